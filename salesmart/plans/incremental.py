"""Incremental refresh: merge a later delivery into silver and refresh the KPIs.

Silver versions are written side by side (``silver_sales/version=<n>``), in a new
folder for every run, and the catalog table ``merged.silver_sales`` is pointed at the newest one, so a reader never
sees a half-written table and the previous version stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import kpis
from salesmart.operators.merge import merge_cleaned
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans.reports import KPI_DASHBOARD_SQL, SILVER_SALES_SQL
from salesmart.plans.storage import run_dir, publish, write_parquet
from salesmart.schemas import SILVER_COLUMNS
from salesmart.sources.tables import read_feed

SILVER, KPI = "silver_sales", "kpi_dashboard"
#: Database of the tables that these jobs publish.
FAMILY = "merged"


def upsert_silver(
    spark: SparkSession, current: str, delivery: DataFrame, target: str, staging: str
) -> DataFrame:
    """Writes silver at ``current`` merged with ``delivery`` to ``target`` and returns it.

    The delivery is first reduced to silver rows and written to ``staging``
    once; the merge then reads that small table instead of recomputing it.
    """
    write_parquet(silver_with_lineage(delivery), staging)
    merged = merge_cleaned(spark.read.parquet(current), spark.read.parquet(staging))
    write_parquet(merged, target)
    return spark.read.parquet(target)


def merged_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from txn_feed, then txn_increment upserted into it (two versions)."""
    lake_dir = run_dir(spark, "incremental")
    first = f"{lake_dir}/{SILVER}/version=1"
    second = f"{lake_dir}/{SILVER}/version=2"
    write_parquet(silver_with_lineage(read_feed(spark, data_dir, "txn_feed")), first)
    merged = upsert_silver(
        spark, first, read_feed(spark, data_dir, "txn_increment"), second, f"{lake_dir}/delivery_silver"
    )
    publish(spark, SILVER, second, FAMILY)
    return merged


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after merging the later delivery: equals a rebuild from both."""
    return merged_silver(spark, data_dir).select(*SILVER_COLUMNS)


def kpi_dashboard_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the kpi_dashboard table from the merged silver and returns it."""
    silver = merged_silver(spark, data_dir)
    path = f"{run_dir(spark, 'incremental')}/{KPI}"
    write_parquet(kpis.kpi_dashboard(silver), path)
    publish(spark, KPI, path, FAMILY)
    return spark.read.parquet(path)


# Both deliveries together, in one arrival order: what the merge must equal.
BOTH_DELIVERIES = "(SELECT * FROM txn_feed UNION ALL SELECT * FROM txn_increment)"
SILVER_INCREMENTAL_MERGE_SQL = SILVER_SALES_SQL.replace("SELECT * FROM txn_feed", f"SELECT * FROM {BOTH_DELIVERIES}", 1)
KPI_DASHBOARD_AFTER_MERGE_SQL = KPI_DASHBOARD_SQL.replace(
    "SELECT * FROM txn_feed", f"SELECT * FROM {BOTH_DELIVERIES}", 1
)
