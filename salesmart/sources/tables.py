"""Reading lake tables stored as Parquet under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_COLUMNS


class MissingColumns(ValueError):
    """Raised when an input lacks one of the ten raw order columns."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Reading Parquet lets Catalyst prune columns and push filters into the scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def check_raw_columns(df: DataFrame) -> DataFrame:
    """Returns ``df`` unchanged if it holds the ten raw columns (exact names)."""
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumns(f"input lacks the raw order columns {missing}")
    return df


def read_feed(spark: SparkSession, data_dir: str, name: str = "txn_feed") -> DataFrame:
    """A point-of-sale feed table, checked for the raw order columns."""
    return check_raw_columns(read_table(spark, data_dir, name))
