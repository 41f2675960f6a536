"""Data-quality reports on the raw feed: duplicate orders and coerced values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import is_missing, parse_iso_date, parse_plain_decimal
from salesmart.operators.dedup import CROWDED, by_crowding
from salesmart.schemas import ARRIVAL_ORDER, RAW_COLUMNS

# The columns that silver parses, with the parser it applies.
PARSED_COLUMNS = {
    "quantity": parse_plain_decimal,
    "sales": parse_plain_decimal,
    "profit": parse_plain_decimal,
    "order_date": parse_iso_date,
}


def duplicate_orders_audit(
    feed: DataFrame,
    key: str = "order_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    kept: Sequence[str] = ("src_file", "src_row"),
    crowded: int = CROWDED,
) -> DataFrame:
    """Orders that arrived more than once (null ids count as one order).

    copies is the number of records; versions the number of distinct
    combinations of the ten order columns (null equals null); the first and
    last receipt times; and the file and line of the first arrival, which is the
    record silver keeps. Records are brought together by order id once and counted there.
    Only orders that may have more than ``crowded`` records are first counted by version
    where they are read, so that no task gets all records of a very hot id.
    """
    few, many = by_crowding(feed, key, crowded)
    return _repeated(few.repartition(key), key, order, kept).unionByName(_repeated(many, key, order, kept))


def _repeated(feed: DataFrame, key: str, order: Sequence[str], kept: Sequence[str]) -> DataFrame:
    version = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    first = F.min_by(F.struct(*[F.col(c) for c in kept]), F.struct(*[F.col(c) for c in order]))
    agg = feed.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        first.alias("_kept"),
    )
    return agg.where(F.col("copies") > 1).select(
        key,
        "copies",
        "versions",
        "first_received_at",
        "last_received_at",
        F.col("_kept")[kept[0]].alias("kept_src_file"),
        F.col("_kept")[kept[1]].alias("kept_src_row"),
    )


def coercion_report(kept: DataFrame) -> DataFrame:
    """Per parsed column: kept rows, missing values, unparseable values, replaced.

    One pass computes all counts; the result is unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, parse in PARSED_COLUMNS.items():
        missing = is_missing(c)
        bad = ~missing & parse(F.col(c)).isNull()
        aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        aggs.append(F.count_if(bad).alias(f"{c}__unparseable"))
    wide = kept.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__unparseable").alias("unparseable"),
            )
            for c in PARSED_COLUMNS
        ]
    )
    return wide.select("rows", F.inline(per_column)).select(
        "column",
        "rows",
        "missing",
        "unparseable",
        (F.col("missing") + F.col("unparseable")).alias("replaced"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Feed latency per received day (UTC), over every delivered record.

    records: records received that day; dated_records: those with a valid order
    date; late_records: dated records received more than ``late_after_days``
    days after their order date; max_delay_days: the longest such delay.
    """
    received = utc_date(F.col("received_at"))
    ordered = parse_iso_date(F.col("order_date"))
    delay = F.datediff(received, ordered)
    return (
        feed.select(received.alias("received_date"), delay.alias("_delay"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("_delay").alias("dated_records"),
            F.count_if(F.col("_delay") > late_after_days).alias("late_records"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def region_variants(silver: DataFrame) -> DataFrame:
    """Region text variants that normalise to the same region.

    One row per non-null region value: region_key is the value trimmed and
    lower-cased; rows counts silver rows with that exact value; variants counts
    the distinct values sharing its key; canonical marks the most frequent value
    of each key (ties to the smaller value by code point). Two aggregation
    levels over one row per region value, so the second step is tiny.
    """
    per_value = (
        silver.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("region_key", F.lower(F.trim(F.col("region"))))
    )
    by_key = Window.partitionBy("region_key")
    best = Window.partitionBy("region_key").orderBy(F.col("rows").desc(), F.col("region").asc())
    return per_value.select(
        "region_key",
        "region",
        "rows",
        F.count(F.lit(1)).over(by_key).alias("variants"),
        (F.row_number().over(best) == 1).alias("canonical"),
    )
