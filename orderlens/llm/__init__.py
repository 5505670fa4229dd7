"""Operations for preparing text corpora: formatting, tokens, duplicates, quality, privacy, packing.

Every operator takes a ``DataFrame`` and the names of its id and text columns,
reads only those columns, and returns a ``DataFrame``; nothing else in the
package imports this one.  ``queries`` holds the ready-made reports over a
folder of corpus tables.
"""
