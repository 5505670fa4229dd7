"""Dashboard feeds come from the saved summary tables and agree with the reports."""

from __future__ import annotations

from orderlens.plans import jobs, reports
from orderlens.plans.dashboard import dashboard_feeds


def test_feeds_agree_with_the_reports(spark, odd):
    jobs.save_summary_tables(spark, odd)
    feeds = dashboard_feeds(jobs.load_summary_tables(spark))
    found = {}
    for r in feeds.orderBy("chart", "position").collect():
        found.setdefault(r.chart, []).append((r.position, r.label, r.value))
    assert len(found) == 11 and all([p for p, _, _ in rows] == list(range(1, len(rows) + 1)) for rows in found.values())
    same = {"category_revenue": reports.top10_category_revenue, "state_sales": reports.top10_state_sales,
            "seller_performance": reports.top10_seller_revenue, "delivery_performance": reports.top10_slowest_cities,
            "category_delay": reports.top10_category_delay, "top_products": reports.top_products,
            "payment_analysis": reports.payment_analysis, "high_risk_sellers": reports.high_risk_sellers}
    for chart, report in same.items():
        want = [tuple(r) for r in report(spark, odd).collect()]
        assert sorted((v for _, _, v in found[chart]), reverse=True) == sorted((float(v) for _, v in want), reverse=True)
        assert {label for _, label, _ in found[chart]} == {label for label, _ in want}
    assert [v for _, _, v in found["kpi"]] == [float(x) for x in reports.kpi_overview(spark, odd).first()]
    assert {label for _, label, _ in found["delay_summary"]} <= {"0", "1"}
    months = [label for _, label, _ in found["monthly_sales"]]
    assert months == sorted(months) and all(len(m) == 7 for m in months)


def test_feeds_read_no_order_lines(spark, odd):
    jobs.save_summary_tables(spark, odd)
    files = dashboard_feeds(jobs.load_summary_tables(spark)).inputFiles()
    assert files and not any("/order_lines/" in f or odd in f for f in files)
