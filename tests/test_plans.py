"""Physical plan checks: no Python in the hot path, pruned scans, bounded hot keys."""

import pytest

from salesmart.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["kpi_dashboard", "silver_sales", "star_view", "duplicate_orders_audit", "kpi_churn_risk",
     "kpi_top_product_margin_by_region", "dim_region_sorted", "region_sales_share"],
)
def test_no_python_evaluation(spark, data_root, name):
    text = plan(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_kpi_scan_reads_only_needed_columns(spark, data_root):
    text = plan(reports.kpi_dashboard(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    for unused in ("category", "sub_category", "product_id", "quantity", "order_date"):
        assert unused not in scan.split("ReadSchema")[0].split("[")[1], unused


def test_dedup_limits_each_key_before_the_shuffle(spark, data_root):
    text = plan(reports.silver_sales(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_churn_as_of_date_is_a_scalar_subquery(spark, data_root):
    text = plan(reports.kpi_churn_risk(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Subquery" in text


def test_single_partition_steps_see_only_aggregated_rows(spark, data_root):
    # The numbering and grand-total windows run on one partition, after a distinct
    # or an aggregation, never on fact-sized rows.
    for name in ("dim_region_sorted", "region_sales_share", "dim_region_first_seen"):
        df = getattr(reports, name)(spark, f"{data_root}/sf0.001")
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        window_at = [i for i, line in enumerate(lines) if "Window" in line][0]
        assert any("Aggregate" in line for line in lines[window_at + 1:]), name


@pytest.mark.parametrize(
    "name,key",
    [("dim_customer_first", "customer_id"), ("dim_customer_last", "customer_id"),
     ("dim_product_first", "product_id"), ("dim_product_last", "product_id"),
     ("dim_region_sorted", "region"), ("dim_region_first_seen", "region"), ("dim_date", "order_date")],
)
def test_keyed_dimensions_have_one_row_per_key(spark, data_root, name, key):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/odd"
    dim = getattr(reports, name)(spark, data_dir)
    keys = reports.silver(spark, data_dir).select(key).distinct()
    assert dim.count() == keys.count() == dim.select(key).distinct().count()
    assert dim.where(F.col(key).isNull()).count() == keys.where(F.col(key).isNull()).count()
