"""Finds prices that are out of line with the usual price of their product."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.shared import stored


def usual_prices(orders: DataFrame) -> DataFrame:
    """The exact median of the positive prices of each product.

    Equal prices are counted first. Prices with the same length and first three digits form a band; counting
    the bands tells which of them hold the middle, and only those are searched. So no task sorts all prices
    of a product, however many orders it has.
    """
    cents = (F.col("sales") * 100).cast("bigint").cast("string")
    band = F.length(cents) * 1000 + F.rpad(F.substring(cents, 1, 3), 3, "0").cast("int")
    counted = stored(orders.where("sales > 0").groupBy("product_id", band.alias("band"), "sales").agg(F.count("*").alias("n")), "price-counts")
    product = Window.partitionBy("product_id")
    bands = counted.groupBy("product_id", "band").agg(F.sum("n").alias("in_band")).select(
        "product_id", "band", "in_band", (F.sum("in_band").over(product.orderBy("band")) - F.col("in_band")).alias("before"),
        F.expr("(sum(in_band) OVER (PARTITION BY product_id) + 1) div 2").alias("lower"),
        F.expr("sum(in_band) OVER (PARTITION BY product_id) div 2 + 1").alias("upper"),
    ).where("before < upper AND before + in_band >= lower")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("product_id", "band").orderBy("sales"))
    middle = counted.join(bands, ["product_id", "band"]).withColumn("upto", upto).groupBy("product_id").agg(
        F.min(F.when(F.col("upto") >= F.col("lower"), F.col("sales"))).alias("a"), F.min(F.when(F.col("upto") >= F.col("upper"), F.col("sales"))).alias("b"))
    return middle.select("product_id", ((F.col("a") + F.col("b")) * F.lit(Decimal("0.5"))).cast("decimal(20,3)").alias("usual_price"))


def price_outliers(silver: DataFrame, factor: int | Decimal = 10) -> DataFrame:
    """Orders whose price, sign ignored, is at least ``factor`` times the usual price of their product."""
    orders = stored(silver.where("product_id IS NOT NULL").select("order_id", "product_id", "sales"), "prices")
    price = F.abs("sales")
    listed = orders.join(usual_prices(orders), "product_id").where(price >= F.lit(Decimal(factor)) * F.col("usual_price"))
    return listed.select("order_id", "product_id", "sales", "usual_price", (price.cast("double") / F.col("usual_price").cast("double")).alias("price_ratio"))
