"""Silver rules, dimension policies and KPIs on hand-built rows."""

from datetime import date
from decimal import Decimal

import pytest

from salesmart.operators import audit, dimensions, kpis
from salesmart.operators.dedup import dedup_orders, keep_first
from salesmart.operators.silver import silver_sales, silver_with_lineage
from tests.rows import feed_df


@pytest.fixture()
def silver(spark):
    return silver_with_lineage(feed_df(spark))


def by_id(rows):
    return {r["order_id"]: r for r in rows}


def test_silver_keeps_first_arrival_and_cleans(spark, silver):
    rows = by_id(silver.collect())
    assert sorted(rows, key=lambda k: (k is None, k)) == [1, 2, 3, 4, 5, 6, 7, 8, None]
    assert rows[1]["customer_id"] == "C1" and rows[1]["sales"] == Decimal("500.00")
    assert rows[1]["revenue"] == Decimal("1000.00") and rows[1]["customer_segment"] == "Low Value"
    assert rows[2]["customer_segment"] == "Medium Value"
    assert rows[3]["quantity"] == Decimal("1.00") and rows[3]["profit"] == Decimal("0.00")
    assert rows[3]["customer_segment"] == "Medium Value"
    assert rows[4]["revenue"] == Decimal("3000.03") and rows[4]["customer_segment"] == "High Value"
    assert rows[5]["sales"] == Decimal("0.00") and rows[5]["profit"] == Decimal("0.00")
    assert rows[5]["order_date"] is None and rows[5]["region"] is None
    assert rows[6]["quantity"] == Decimal("0.00") and rows[6]["revenue"] == Decimal("0.00")
    assert rows[7]["order_date"] is None  # MM/dd/yyyy is not a yyyy-MM-dd date
    assert rows[7]["revenue"] == Decimal("0.13")  # 0.125 rounds half up
    assert rows[8]["quantity"] == Decimal("1.00") and rows[8]["profit"] == Decimal("1.01")
    assert rows[8]["customer_id"] == "c4 " and rows[8]["region"] == " North "
    assert rows[None]["customer_id"] == "C5" and rows[None]["order_date"] is None
    assert rows[None]["sales"] == Decimal("-20.00")
    assert rows[2]["order_date"] == date(2026, 1, 31)


def test_silver_columns(spark):
    cols = silver_sales(feed_df(spark)).columns
    assert cols == [
        "order_id", "customer_id", "product_id", "region", "order_date", "quantity", "sales", "profit",
        "category", "sub_category", "received_at", "revenue", "customer_segment",
    ]


def test_dedup_is_idempotent_and_keeps_values(spark):
    once = dedup_orders(feed_df(spark))
    twice = dedup_orders(once)
    assert once.count() == 9
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    raw = by_id(once.collect())
    assert raw[8]["quantity"] == "two" and raw[3]["quantity"] == ""


def test_dedup_does_not_depend_on_partitioning(spark):
    df = feed_df(spark)
    a = sorted(map(tuple, dedup_orders(df.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, dedup_orders(df.repartition(7, "src_row")).collect()), key=repr)
    assert a == b


def test_keep_first_on_hot_key(spark):
    # One key holding most rows still yields its single first row.
    rows = [(1 if i % 10 else i, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, seq long")
    got = {r["k"]: r["seq"] for r in keep_first(df, ["k"], ["seq"]).collect()}
    assert got[1] == 1 and len(got) == 501


def test_dimension_policies(spark, silver):
    distinct = dimensions.dim_customer(silver, "distinct").collect()
    first = {r["customer_id"]: r["customer_segment"] for r in dimensions.dim_customer(silver, "first").collect()}
    last = {r["customer_id"]: r["customer_segment"] for r in dimensions.dim_customer(silver, "last").collect()}
    assert first["C1"] == "Low Value" and last["C1"] == "Medium Value"
    assert len([r for r in distinct if r["customer_id"] == "C1"]) == 2
    assert None in first and None in last  # the null member
    products = {r["product_id"]: (r["category"], r["sub_category"]) for r in dimensions.dim_product(silver, "last").collect()}
    assert products["P1"] == ("Technology", "Laptop")
    regions = [(r["region"], r["region_id"]) for r in dimensions.dim_region_sorted(silver).orderBy("region_id").collect()]
    assert regions == [(" North ", 1), ("East", 2), ("NA", 3), ("North", 4), ("West", 5), (None, 6)]
    seen = {r["region"]: r["region_id"] for r in dimensions.dim_region_first_seen(silver).collect()}
    assert seen["West"] == 1 and seen["East"] == 2
    dates = {r["order_date"]: r for r in dimensions.dim_date(silver).collect()}
    assert dates[date(2026, 4, 1)]["quarter"] == 2 and dates[None]["year"] is None
    text = {r["order_date"]: r for r in dimensions.dim_date_text(silver).collect()}
    assert (text[date(2026, 2, 1)]["month"], text[date(2026, 2, 1)]["day"]) == ("02", "01")


def test_kpi_dashboard_values(spark, silver):
    got = {r["region"]: r for r in kpis.kpi_dashboard(silver).collect()}
    assert got["East"]["total_sales"] == Decimal("2000.01")
    assert got["East"]["avg_profit"] == 50.0 and got["East"]["unique_customers"] == 1
    assert got["West"]["total_sales"] == Decimal("1700.01")
    assert got["West"]["avg_profit"] == pytest.approx(100 / 3)
    assert got[None]["total_sales"] == Decimal("0.00")
    total = sum(r["total_sales"] for r in got.values())
    assert total == kpis.total_sales(silver).collect()[0]["total_sales"]
    known = kpis.kpi_dashboard(silver, drop_null_region=True).collect()
    assert None not in {r["region"] for r in known} and len(known) == len(got) - 1


def test_ratio_kpis_on_empty_silver(spark, silver):
    empty = silver.limit(0)
    assert kpis.repeat_customer_pct(empty).collect()[0]["repeat_customer_pct"] is None
    assert kpis.avg_basket_size(empty).collect()[0]["avg_basket_size"] is None
    assert kpis.revenue_per_order(empty).collect()[0]["revenue_per_order"] is None


def test_growth_needs_the_immediately_preceding_period(spark):
    from tests.rows import T0

    rows = [
        (i, "C1", "P1", "West", d, "1", s, "1", "x", "y", "f.csv", i, T0)
        for i, (d, s) in enumerate([("2026-01-10", "100"), ("2026-02-10", "150"), ("2026-04-10", "90")], start=1)
    ]
    growth = {r["month"]: r for r in kpis.regional_growth(silver_with_lineage(feed_df(spark, rows))).collect()}
    assert growth[date(2026, 2, 1)]["growth_pct"] == pytest.approx(50.0)
    assert growth[date(2026, 4, 1)]["prev_sales"] is None and growth[date(2026, 4, 1)]["growth_pct"] is None


def test_top_margin_ties_go_to_smaller_product(spark):
    from tests.rows import T0

    rows = [
        (1, "C1", "P2", "West", "2026-01-10", "1", "100", "10", "x", "y", "f.csv", 1, T0),
        (2, "C1", "P1", "West", "2026-01-10", "1", "200", "20", "x", "y", "f.csv", 2, T0),
        (3, "C1", "P3", "West", "2026-01-10", "1", "0", "5", "x", "y", "f.csv", 3, T0),
    ]
    top = kpis.top_product_margin(silver_with_lineage(feed_df(spark, rows)), 10).collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, "P1"), (2, "P2")]


def test_audits(spark):
    df = feed_df(spark)
    dup = {r["order_id"]: r for r in audit.duplicate_orders_audit(df).collect()}
    assert set(dup) == {1, 8, None}
    assert dup[1]["copies"] == 2 and dup[1]["versions"] == 2 and dup[1]["kept_src_file"] == "f1.csv"
    assert dup[8]["versions"] == 1
    assert dup[None]["kept_src_file"] == "f1.csv" and dup[None]["kept_src_row"] == 10
    report = {r["column"]: r for r in audit.coercion_report(dedup_orders(df)).collect()}
    assert report["quantity"]["missing"] == 1 and report["quantity"]["unparseable"] == 1
    assert report["sales"]["unparseable"] == 2 and report["profit"]["missing"] == 1
    assert report["order_date"]["unparseable"] == 3 and report["order_date"]["rows"] == 9


def test_parsing_rules(spark):
    from salesmart.functions.cleaning import parse_iso_date, parse_plain_decimal

    dates = ["2024-02-29", "2023-02-29", "0000-01-01", "0001-01-01", "2026-1-05", "2026-01-05 ", None]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in dates], "v string")
           .select(parse_iso_date("v").cast("string")).collect()]
    assert got == ["2024-02-29", None, None, "0001-01-01", None, None, None]
    nums = ["00012.5", "-0.005", "1.", ".5", "1e5", "+3", " 7", "99999999999999999", "9999999999999999.99"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in nums], "v string")
           .select(parse_plain_decimal("v").cast("string")).collect()]
    assert got == ["12.50", "-0.01", None, None, None, None, None, None, "9999999999999999.99"]
