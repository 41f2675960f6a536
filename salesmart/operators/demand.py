"""Forecasts how many units of each product will be ordered."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.shared import stored

#: Days before the cutoff over which a product's units are averaged.
SPANS = (28, 84, 168, 336)


def recent_units(daily: DataFrame, cutoff: date, days: int) -> DataFrame:
    """For every product ordered by ``cutoff``: its usual units in ``days``, judged from each span before that day."""
    ago = F.datediff(F.lit(cutoff).cast("date"), "order_date")
    first = F.least(F.max(ago) + 1, F.lit(max(SPANS)))
    units = lambda span: F.coalesce(F.sum(F.when(ago < span, F.col("units"))), F.lit(0)).cast("double")
    # A product that is younger than the span is judged by the days since its first order, but four weeks at least.
    known = [(units(s) * days / F.greatest(F.least(first, F.lit(s)), F.lit(min(SPANS)))).alias(f"units_{s}") for s in SPANS]
    return daily.where(F.col("order_date") <= F.lit(cutoff)).groupBy("product_id").agg(*known)


def with_actual(products: DataFrame, daily: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Adds the units ordered in the ``days`` after ``cutoff``."""
    later = daily.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(cutoff + timedelta(days=days))))
    actual = later.groupBy("product_id").agg(F.sum("units").cast("decimal(28,2)").alias("actual_units"))
    return products.join(actual, "product_id", "left").fillna(0, ["actual_units"])


def demand_forecast(silver: DataFrame, cutoff: date | None = None, days: int = 28, rounds: int = 4) -> DataFrame:
    """Units of each product in the ``days`` after ``cutoff``: the forecast, and what was ordered.

    The forecast weighs the product's averages over several spans. The weights are learned from
    ``rounds`` earlier periods whose outcome was known by the cutoff. Without any, the average over the
    longest span is taken. By default the cutoff lies ``days`` before the latest order.
    """
    orders = silver.where("order_date IS NOT NULL AND product_id IS NOT NULL")
    daily = stored(orders.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units")), "daily-units")
    if cutoff is None:
        cutoff = (daily.agg(F.max("order_date")).first()[0] or date(1970, 2, 1)) - timedelta(days=days)
    past = daily.where(F.col("order_date") <= F.lit(cutoff))
    learned = None
    for k in range(1, rounds + 1):
        then = cutoff - timedelta(days=days * k)
        seen = with_actual(recent_units(past, then, days), past, then, days)
        learned = seen if learned is None else learned.unionByName(seen)
    learned = stored(learned.withColumn("label", F.col("actual_units").cast("double")), "past-demand")
    columns = [f"units_{s}" for s in SPANS]
    weights, constant = [0.0] * (len(SPANS) - 1) + [1.0], 0.0
    if learned.where("label > 0").limit(1).count():
        model = LinearRegression(regParam=0.1).fit(VectorAssembler(inputCols=columns, outputCol="features").transform(learned))
        weights, constant = model.coefficients.tolist(), model.intercept
    forecast = sum((F.col(c) * w for c, w in zip(columns, weights)), F.lit(constant))
    now = with_actual(recent_units(past, cutoff, days), daily, cutoff, days)
    return now.select("product_id", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"), "actual_units")
