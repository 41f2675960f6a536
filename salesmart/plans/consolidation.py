"""Jobs that bring the feed tables and landed CSV files together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_whole_number
from salesmart.operators.dedup import dedup_orders, keep_first
from salesmart.operators.silver import clean_orders
from salesmart.plans.files import FILE_ORDER, QUARANTINE, landed_records, silver_from_records
from salesmart.plans.storage import run_dir, write_parquet
from salesmart.schemas import MONEY, RAW_COLUMNS, SILVER_COLUMNS
from salesmart.sources.tables import read_feed

#: Feed records arrived before landed ones, by time, file and line; at a tie the earlier delivery is first.
ARRIVAL = ["_landed", "received_at", "src_file", "src_row", "_delivery"]
COMPARED = RAW_COLUMNS[1:]


def consolidated_silver(deliveries: list[DataFrame], landed: DataFrame) -> DataFrame:
    """One silver row per order over feed ``deliveries`` and records of ``landed`` files: the first to arrive.

    ``src_file`` and ``src_row`` name the record that was kept. Landed records have no time of arrival.
    """
    columns = [*RAW_COLUMNS, "src_file", "src_row", "received_at"]
    lines = landed.withColumnsRenamed({"file_name": "src_file", "line_no": "src_row"}).withColumns({
        "order_id": parse_whole_number("order_id"), "received_at": F.lit(None).cast(deliveries[0].schema["received_at"].dataType)})
    every = lines.select(*columns, F.lit(1).alias("_landed"), F.lit(0).alias("_delivery"))
    for k, rows in enumerate(deliveries):
        every = every.unionByName(rows.select(*columns, F.lit(0).alias("_landed"), F.lit(k).alias("_delivery")))
    return clean_orders(dedup_orders(every, "order_id", ARRIVAL)).select(*SILVER_COLUMNS, "src_file", "src_row")


def silver_all_sources(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Writes one silver table over the feed, its later delivery and all landed files; malformed lines are quarantined."""
    lake_dir = run_dir(spark, "all_sources")
    records, quarantine = landed_records(spark, landing_dir)
    write_parquet(quarantine, f"{lake_dir}/{QUARANTINE}")
    write_parquet(consolidated_silver([read_feed(spark, data_dir, t) for t in ("txn_feed", "txn_increment")], records), f"{lake_dir}/silver_sales")
    return spark.read.parquet(f"{lake_dir}/silver_sales")


def _same(a: Column, b: Column, text: bool) -> Column:
    return F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit("")) if text else a.eqNullSafe(b)


def reconcile(landed: DataFrame, feed: DataFrame) -> DataFrame:
    """How the orders of landed records differ from those of the feed, one row per order of the files.

    Both sides are compared as silver. Only orders that the files have are read from the feed.
    Null and empty text are equal here, as files leave missing values empty.
    """
    files = keep_first(silver_from_records(landed).where("order_id IS NOT NULL"), "order_id", FILE_ORDER)
    known = clean_orders(keep_first(feed.join(files.select("order_id"), "order_id", "left_semi"), "order_id"))
    known = known.select("order_id", F.struct(*COMPARED).alias("feed"))
    differs = {c: ~_same(F.col(c), F.col(f"feed.{c}"), files.schema[c].dataType.typeName() == "string") for c in COMPARED}
    names = F.concat_ws(",", *[F.when(d, F.lit(c)) for c, d in differs.items()])
    both = files.join(known, "order_id", "left").withColumn("differing_columns", F.when(F.col("feed").isNotNull(), names))
    status = F.when(F.col("feed").isNull(), "new").when(F.col("differing_columns") == "", "same").otherwise("different")
    return both.select("order_id", "file_name", "line_no", status.alias("status"), "differing_columns",
                       (F.col("sales") - F.col("feed.sales")).try_cast(MONEY).alias("sales_difference"))


def landed_orders_reconciliation(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """Checks every order of the landed files against the feed."""
    return reconcile(landed_records(spark, landing_dir)[0], read_feed(spark, data_dir))
