"""orderlens: order analytics and late-delivery risk on Spark.

* ``orderlens.sources`` - typed loading of the marketplace tables (Parquet or
  CSV), the product-catalog scans and the warehouse database.
* ``orderlens.functions`` - shared column expressions.
* ``orderlens.operators`` - DataFrame-to-DataFrame operators: order lines,
  features, summaries, quality, training rows, models, metrics, catalogs and
  further analyses.
* ``orderlens.plans`` - reports and whole jobs as functions of a session and
  a data folder, with SQL statements of the reports.
* ``orderlens.streaming`` - Structured Streaming jobs over arriving orders and
  items.
"""
