"""Dates silver rows that could not be dated when they came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import ISO_DATE, parse_date
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans.reports import with_silver
from salesmart.plans.storage import run_dir, write_parquet
from salesmart.schemas import SILVER_COLUMNS
from salesmart.sources.tables import read_feed

US_DATE = "MM/dd/yyyy"


def backfill_dates(silver: DataFrame, bronze: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Silver with the dates that the raw records of undated rows give in ``date_format``; ``backfilled`` marks those rows.

    An undated row finds its record by file and line. Dated rows take no part in that, so they are
    neither moved nor changed, and a second run changes nothing.
    """
    found = parse_date("order_date", date_format)
    dates = bronze.select("src_file", "src_row", found.alias("_date")).where("_date IS NOT NULL").distinct()
    rows = silver.drop("backfilled")
    undated = rows.where("order_date IS NULL").drop("order_date").join(dates, ["src_file", "src_row"], "left")
    filled = undated.withColumnRenamed("_date", "order_date").withColumn("backfilled", F.col("order_date").isNotNull())
    return rows.where("order_date IS NOT NULL").withColumn("backfilled", F.lit(False)).unionByName(filled)


def replace_dates(spark: SparkSession, silver_dir: str, bronze: DataFrame, target: str, date_format: str = ISO_DATE) -> DataFrame:
    """Writes the silver table at ``silver_dir`` with its dates filled in as ``target``, and returns it."""
    write_parquet(backfill_dates(spark.read.parquet(silver_dir), bronze, date_format), target)
    return spark.read.parquet(target)


def silver_date_backfill(spark: SparkSession, data_dir: str, date_format: str = US_DATE) -> DataFrame:
    """Writes silver from the feed, then replaces it with one whose undated rows were read in ``date_format``."""
    lake_dir, feed = run_dir(spark, "backfill"), read_feed(spark, data_dir)
    write_parquet(silver_with_lineage(feed), f"{lake_dir}/silver_sales/version=1")
    filled = replace_dates(spark, f"{lake_dir}/silver_sales/version=1", feed, f"{lake_dir}/silver_sales/version=2", date_format)
    return filled.select(*SILVER_COLUMNS, "backfilled")


SILVER_DATE_BACKFILL_SQL = with_silver(
    """
, raw AS (
    SELECT order_id AS id, CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND NOT order_date LIKE '%/0000'
                                THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS us FROM kept
)
SELECT order_id, customer_id, product_id, region, coalesce(order_date, us) AS order_date, quantity, sales, profit,
       category, sub_category, received_at, revenue, customer_segment, order_date IS NULL AND us IS NOT NULL AS backfilled
FROM silver JOIN raw ON id IS NOT DISTINCT FROM order_id
"""
)
