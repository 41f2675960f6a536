"""Sales measures for every combination of some columns, with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUBE_COLUMNS = ("region", "category", "customer_segment", "order_month")
SUMS = {"units": "quantity", "total_sales": "sales", "total_profit": "profit", "total_revenue": "revenue"}


def sales_cube(silver: DataFrame, by: Sequence[str] = CUBE_COLUMNS) -> DataFrame:
    """One row per subset of ``by`` and combination of its values; ``grouped_by`` names the subset.

    Orders are summed per combination and customer, and each customer's sums are brought together. They are
    repeated for each subset only there, where they shrink to one row per group before they are passed on.
    """
    orders = silver.withColumn("order_month", F.trunc("order_date", "month"))
    fine = orders.groupBy(*by, "customer_id").agg(F.count("*").alias("orders"), *[F.sum(c).alias(name) for name, c in SUMS.items()])
    subsets = [subset for n in range(len(by) + 1) for subset in combinations(by, n)]
    groups = F.array(*[
        F.struct(F.lit(",".join(subset)).alias("grouped_by"), *[(F.col(c) if c in subset else F.lit(None).cast(orders.schema[c].dataType)).alias(c) for c in by])
        for subset in subsets
    ])
    measures = ["orders", *SUMS]
    keys = ["grouped_by", *by]
    # Many parts, as each row becomes one for every subset.
    parts = 4 * int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = fine.repartition(parts, "customer_id").select("customer_id", *measures, F.explode(groups).alias("_group"))
    per_customer = repeated.select("customer_id", "_group.*", *measures).groupBy("customer_id", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    return per_customer.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("unique_customers"), *[F.sum(name).cast("decimal(28,2)").alias(name) for name in SUMS])
