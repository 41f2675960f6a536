"""Every report equals the same computation written in SQL and run by DuckDB over the same tables."""

import pytest

from salesmart.plans import incremental, reports
from tests.helpers import assert_same_rows, duck

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(reports) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(reports, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(getattr(reports, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["kpi_dashboard", "silver_sales", "dim_customer_last", "duplicate_orders_audit"])
def test_report_matches_sql_at_larger_scale(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    got = getattr(reports, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(getattr(reports, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_equals_rebuild_from_both_deliveries(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = incremental.silver_incremental_merge(spark, data_dir).collect()
    want = duck(data_dir).execute(incremental.SILVER_INCREMENTAL_MERGE_SQL).fetchall()
    assert_same_rows(got, want)
    kpi = incremental.kpi_dashboard_after_merge(spark, data_dir).collect()
    assert_same_rows(kpi, duck(data_dir).execute(incremental.KPI_DASHBOARD_AFTER_MERGE_SQL).fetchall())


def test_approximate_customers_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = {r["region"]: r["unique_customers_est"] for r in reports.kpi_unique_customers_approx(spark, data_dir).collect()}
    exact = {r["region"]: r["unique_customers"] for r in reports.kpi_dashboard(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.05 * n, region
