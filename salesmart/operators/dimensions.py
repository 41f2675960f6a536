"""Gold dimensions built from silver.

Customer and product dimensions come in three policies:

* ``distinct`` - every observed combination of key and attributes (not keyed);
* ``first``    - one row per key, attributes of the key's first silver row;
* ``last``     - one row per key, attributes of the key's last silver row (default).

"First" and "last" follow the arrival order of the silver rows. A null key is
one member of the dimension, so a null-safe join never loses or multiplies
fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import keep_first, keep_last
from salesmart.schemas import ARRIVAL_ORDER

POLICIES = ("distinct", "first", "last")


def dimension(
    silver: DataFrame,
    key: str,
    attrs: Sequence[str],
    policy: str = "last",
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """A dimension over ``key`` with ``attrs`` under one of the three policies."""
    cols = [key, *attrs]
    if policy == "distinct":
        return silver.select(*cols).distinct()
    if policy not in POLICIES:
        raise ValueError(f"unknown dimension policy {policy!r}; expected one of {POLICIES}")
    rows = silver.select(*cols, *order)
    picked = keep_first(rows, [key], order) if policy == "first" else keep_last(rows, [key], order)
    return picked.select(*cols)


def dim_customer(silver: DataFrame, policy: str = "last", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Customer dimension: customer_id and the transaction value segment."""
    return dimension(silver, "customer_id", ["customer_segment"], policy, order)


def dim_product(silver: DataFrame, policy: str = "last", order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Product dimension: product_id, category and sub_category (taken together)."""
    return dimension(silver, "product_id", ["category", "sub_category"], policy, order)


def date_parts(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Adds integer year, month, day and quarter of a date column (null stays null)."""
    d = F.col(col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "quarter": F.quarter(d),
        }
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Observed order dates (the null date included) with integer parts."""
    return date_parts(silver.select("order_date").distinct())


def dim_date_text(silver: DataFrame) -> DataFrame:
    """Observed order dates with zero-padded text year, month and day."""
    d = F.col("order_date")
    return silver.select("order_date").distinct().withColumns(
        {
            "year": F.date_format(d, "yyyy"),
            "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd"),
        }
    )


def dim_region_sorted(silver: DataFrame) -> DataFrame:
    """Distinct regions numbered 1..n by code-point order of the text, null last.

    The numbering window has no partition, but it runs after the distinct, so
    it sees one row per region value.
    """
    regions = silver.select("region").distinct()
    w = Window.orderBy(F.asc_nulls_last("region"))
    return regions.withColumn("region_id", F.row_number().over(w))


def dim_region_first_seen(silver: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Distinct regions numbered 1..n by the arrival of each region's first row."""
    first = silver.groupBy("region").agg(F.min(F.struct(*order)).alias("_first"))
    w = Window.orderBy("_first")
    return first.withColumn("region_id", F.row_number().over(w)).select("region", "region_id")
