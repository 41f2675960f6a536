"""Dimension history, the sales cube, price review and demand forecasts."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.operators import demand, history, prices
from salesmart.plans import analysis, reports
from tests.helpers import assert_same_rows, duck

SILVER = "product_id string, order_date date, quantity decimal(18,2)"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["dimension_history", "sales_cube", "price_outlier_review"])
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(analysis, name)(spark, data_dir).collect()
    assert got
    assert_same_rows(got, duck(data_dir).execute(getattr(analysis, name.upper() + "_SQL")).fetchall())


def test_current_versions_are_the_dimensions(spark, data_root):
    data_dir = f"{data_root}/odd"
    current = analysis.dimension_history(spark, data_dir).where("is_current")
    customers = current.where("dimension = 'customer'").select("member_id", "customer_segment")
    assert_same_rows(customers.collect(), reports.dim_customer_last(spark, data_dir).collect())
    products = current.where("dimension = 'product'").select("member_id", "category", "sub_category")
    assert_same_rows(products.collect(), reports.dim_product_last(spark, data_dir).collect())


def test_an_earlier_state_that_returns_is_a_new_version(spark):
    rows = [("a", None, 1), ("a", None, 2), ("a", "x", 3), ("a", None, 4), (None, "x", 1)]
    silver = spark.createDataFrame(rows, "id string, state string, t int").selectExpr("id", "state", "timestamp_seconds(t) AS received_at", "'f' AS src_file", "t AS src_row")
    got = history.dimension_versions(silver, "id", ["state"]).selectExpr("id", "state", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "is_current")
    assert_same_rows(got.collect(), [("a", None, 1, 3, False), ("a", "x", 3, 4, False), ("a", None, 4, None, True), (None, "x", 1, None, True)])


def test_median_over_many_bands(spark):
    values = {"odd": [5, 99, 100, 101, 12345678], "even": [1, 2, 1000, 100000], "one": [7], "ties": [3] * 9 + [4] * 9}
    orders = spark.createDataFrame([(k, Decimal(v) / 100) for k, vs in values.items() for v in [*vs, 0, -5]], "product_id string, sales decimal(18,2)")
    got = {r["product_id"]: r["usual_price"] for r in prices.usual_prices(orders).collect()}
    assert got == {"odd": Decimal("1.000"), "even": Decimal("5.010"), "one": Decimal("0.070"), "ties": Decimal("0.035")}


def test_forecast_beats_repeating_the_last_weeks(spark, data_root):
    silver = reports.silver(spark, f"{data_root}/sf0.01")
    rows = demand.demand_forecast(silver).collect()
    cutoff = silver.agg(F.max("order_date")).first()[0] - timedelta(days=28)
    dated = silver.where((F.col("order_date") <= F.lit(cutoff)) & (F.col("order_date") > F.lit(cutoff - timedelta(days=28))))
    last = {r["product_id"]: float(r["units"]) for r in dated.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()}
    actual = {r["product_id"]: float(r["actual_units"]) for r in rows}
    missed = sum(abs(r["forecast_units"] - actual[r["product_id"]]) for r in rows)
    repeated = sum(abs(last.get(p, 0) - units) for p, units in actual.items())
    assert missed <= 0.85 * repeated
    assert abs(sum(r["forecast_units"] for r in rows) - sum(actual.values())) <= 0.1 * sum(actual.values())


def test_later_orders_do_not_change_the_forecast(spark):
    cutoff = date(2026, 3, 1)
    rows = [(p, cutoff - timedelta(days=d), Decimal(q)) for p, q in (("a", 1), ("b", 5)) for d in range(0, 200, 3)]
    late = [("a", cutoff + timedelta(days=2), Decimal(99)), ("new", cutoff + timedelta(days=2), Decimal(1)), ("b", cutoff + timedelta(days=29), Decimal(1))]
    forecast = lambda extra: {r[0]: tuple(r)[1:] for r in demand.demand_forecast(spark.createDataFrame(rows + extra, SILVER), cutoff).collect()}
    before, after = forecast([]), forecast(late)
    assert {p: v[0] for p, v in before.items()} == pytest.approx({p: v[0] for p, v in after.items()}) and set(after) == {"a", "b"}
    assert (after["a"][1], after["b"][1]) == (99, 0)
    assert demand.demand_forecast(spark.createDataFrame([], SILVER)).count() == 0
