"""Jobs over landed CSV files: headed reads bound by header name, into the layers.

``landing_dir`` is a folder of landed CSV files (any depth); a file's name is
its path relative to that folder. Arrival order of landed records is
(file_name, line_no).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.cleaning import parse_whole_number
from salesmart.operators import csv_records
from salesmart.operators.dedup import keep_first
from salesmart.operators.silver import add_load_time, clean_orders
from salesmart.plans.medallion import BRONZE, build_layers, run_time
from salesmart.plans.storage import run_dir, write_parquet
from salesmart.schemas import RAW_COLUMNS
from salesmart.sources.landing import read_lines_and_heads

FILE_ORDER = ["file_name", "line_no"]
QUARANTINE = "retail_sales_quarantine"

# Silver from files: the silver columns with the kept line's file and number.
FILE_SILVER_COLUMNS = [
    *RAW_COLUMNS,
    "file_name",
    "line_no",
    "revenue",
    "customer_segment",
]


def landed_records(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of every landed file under ``landing_dir``."""
    lines, heads = read_lines_and_heads(spark, landing_dir)
    return csv_records.split_records(lines, heads=heads)


def silver_from_records(records: DataFrame) -> DataFrame:
    """First line per order id text (by file and line), cleaned and enriched.

    The order id is typed after the deduplication, so two different junk ids
    stay two orders.
    """
    return clean_records(keep_first(records, ["order_id"], FILE_ORDER))


def clean_records(kept: DataFrame) -> DataFrame:
    """Landed records as silver rows, one for one."""
    cleaned = clean_orders(kept.withColumn("order_id", parse_whole_number("order_id")))
    extra = [c for c in cleaned.columns if c not in FILE_SILVER_COLUMNS]
    return cleaned.select(*FILE_SILVER_COLUMNS, *extra)


def write_bronze_from_files(
    spark: SparkSession, landing_dir: str, lake_dir: str, run_ts: datetime | None = None
) -> tuple[DataFrame, int, int]:
    """Writes bronze (records + load time) and the quarantine of malformed lines."""
    records, quarantine = landed_records(spark, landing_dir)
    n_bad = write_parquet(quarantine, f"{lake_dir}/{QUARANTINE}")
    n = write_parquet(add_load_time(records, run_time(run_ts)), f"{lake_dir}/{BRONZE}")
    return spark.read.parquet(f"{lake_dir}/{BRONZE}"), n, n_bad


def bronze_ingest_csv(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Landed files into the bronze table, malformed lines quarantined; bronze read back."""
    bronze, _, _ = write_bronze_from_files(spark, landing_dir, run_dir(spark, "files_bronze"), run_ts)
    return bronze


def feed_header_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: header checks and counts of data and malformed lines."""
    lines, heads = read_lines_and_heads(spark, landing_dir)
    return csv_records.header_report(lines, heads=heads)


def csv_scan_raw(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed records with every order column as raw text (bound by header name)."""
    records, _ = landed_records(spark, landing_dir)
    return records


def csv_scan_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed records with typed columns; unparseable values are null (no defaults)."""
    records, _ = landed_records(spark, landing_dir)
    return csv_records.typed_records(records)


def silver_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The raw-to-silver job over landed files."""
    records, _ = landed_records(spark, landing_dir)
    return silver_from_records(records)


def medallion_refresh_csv(spark: SparkSession, landing_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The whole layered job from landed files, with gates before gold."""
    lake_dir = run_dir(spark, "files_medallion")
    records, quarantine = landed_records(spark, landing_dir)
    write_parquet(quarantine, f"{lake_dir}/{QUARANTINE}")
    bronze_rows = add_load_time(records, run_time(run_ts))
    return build_layers(spark, bronze_rows, silver_from_records, lake_dir, order=FILE_ORDER, family="landed")

