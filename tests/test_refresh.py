"""The nightly refresh publishes every report as a table that holds what the report returns."""

from retailstar.plans.refresh import DASHBOARD_REPORTS, nightly_report_refresh
from tests.builders import line, make_star


def test_every_report_is_published(spark, tmp_path):
    star = make_star(spark, [line(1), line(2, order_id="O-2", product_id=2, customer_id=2, location_id=2), line(3, product_id=3)])
    published = {r["report"]: r for r in nightly_report_refresh(star, str(tmp_path)).collect()}
    assert set(published) == set(DASHBOARD_REPORTS)
    for name in ("load_reconciliation", "top_customers_brief", "products_bought_together"):
        want = sorted(map(tuple, DASHBOARD_REPORTS[name](star).collect()))
        assert sorted(map(tuple, spark.read.parquet(published[name]["path"]).collect())) == want
        assert published[name]["row_count"] == len(want)
