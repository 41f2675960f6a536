"""Layered refresh jobs: bronze, silver, the star schema and the KPI table.

The order of work is what makes a refresh safe to rerun:

1. bronze is written with one load time for the whole run;
2. silver is derived from bronze and written once; every gold table reads the
   written silver, so the deduplication shuffle runs once per refresh and gold
   never recomputes the lineage back to the raw feed;
3. the acceptance gates run on the written silver, and a failure raises before
   any gold table is touched, so the previous gold stays as it was;
4. gold tables are replaced one by one. Every write replaces its table whole,
   so running the job again, or after a stop midway, leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimensions, kpis, star
from salesmart.operators.quality import MIN_ROWS, enforce_gates
from salesmart.operators.silver import add_load_time, silver_with_lineage
from salesmart.plans.reports import with_silver
from salesmart.plans.storage import run_dir, publish, spread_narrow, write_parquet, written_tables
from salesmart.schemas import ARRIVAL_ORDER
from salesmart.sources.tables import check_raw_columns, read_feed

BRONZE, SILVER, FACT, KPI = "retail_sales", "silver_sales", "fact_sales", "kpi_dashboard"
DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, DIM_DATE = "dim_customer", "dim_product", "dim_region", "dim_date"
PUBLISHED = (BRONZE, SILVER, FACT, KPI)


def run_time(run_ts: datetime | None = None) -> datetime:
    """The load time of a run: given, or now (UTC), fixed once per run."""
    return run_ts or datetime.now(timezone.utc).replace(microsecond=0)


def write_bronze(spark: SparkSession, raw: DataFrame, lake_dir: str, run_ts: datetime) -> tuple[DataFrame, int]:
    """Checks the raw columns, stamps the load time and writes bronze."""
    rows = write_parquet(spread_narrow(add_load_time(check_raw_columns(raw), run_ts)), f"{lake_dir}/{BRONZE}")
    return spark.read.parquet(f"{lake_dir}/{BRONZE}"), rows


def write_silver(spark: SparkSession, silver: DataFrame, lake_dir: str) -> tuple[DataFrame, int]:
    rows = write_parquet(silver, f"{lake_dir}/{SILVER}")
    return spark.read.parquet(f"{lake_dir}/{SILVER}"), rows


def gold_tables(
    silver: DataFrame, with_dimensions: bool = True, order: Sequence[str] = ARRIVAL_ORDER
) -> dict[str, DataFrame]:
    """The gold tables derived from (written) silver, keyed by table name.

    ``order`` is the arrival order of silver rows that picks each customer's and
    product's last attributes.
    """
    gold = {FACT: star.fact_sales(silver)}
    if with_dimensions:
        gold[DIM_CUSTOMER] = dimensions.dim_customer(silver, "last", order)
        gold[DIM_PRODUCT] = dimensions.dim_product(silver, "last", order)
        gold[DIM_REGION] = dimensions.dim_region_sorted(silver)
        gold[DIM_DATE] = dimensions.dim_date(silver)
    gold[KPI] = kpis.kpi_dashboard(silver)
    return gold


def write_gold(spark: SparkSession, silver: DataFrame, lake_dir: str, with_dimensions: bool = True,
               publish_names: bool = True, order: Sequence[str] = ARRIVAL_ORDER, family: str | None = None) -> list[tuple[str, int]]:
    """Writes the gold tables. They are independent Spark jobs over the written
    silver, so they are submitted together and share the cluster's cores."""
    tables = gold_tables(silver, with_dimensions, order)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_parquet, df, f"{lake_dir}/{name}") for name, df in tables.items()}
        counts = [(name, futures[name].result()) for name in tables]
    if publish_names:
        for name in tables:
            if name in PUBLISHED:
                publish(spark, name, f"{lake_dir}/{name}", family)
    return counts


def build_layers(
    spark: SparkSession,
    bronze_rows: DataFrame,
    make_silver: Callable[[DataFrame], DataFrame],
    lake_dir: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    with_dimensions: bool = True,
    publish_names: bool = True,
    min_rows: int = MIN_ROWS,
    family: str | None = None,
) -> DataFrame:
    """Writes bronze, then silver from the written bronze, gates, then gold.

    Returns one (table, rows) row per written table.
    """
    n_bronze = write_parquet(spread_narrow(bronze_rows), f"{lake_dir}/{BRONZE}")
    bronze = spark.read.parquet(f"{lake_dir}/{BRONZE}")
    silver, n_silver = write_silver(spark, make_silver(bronze), lake_dir)
    if publish_names:
        publish(spark, BRONZE, f"{lake_dir}/{BRONZE}", family)
        publish(spark, SILVER, f"{lake_dir}/{SILVER}", family)
    enforce_gates(silver, min_rows)
    gold = write_gold(spark, silver, lake_dir, with_dimensions, publish_names, order, family)
    return written_tables(spark, [(BRONZE, n_bronze), (SILVER, n_silver), *gold])


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    lake_dir: str,
    run_ts: datetime | None = None,
    with_dimensions: bool = True,
    publish_names: bool = True,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Rebuilds every layer from the raw feed ``raw`` under ``lake_dir``.

    Writes retail_sales (bronze), silver_sales, fact_sales, the four default
    dimensions (unless ``with_dimensions`` is false) and kpi_dashboard, gating
    gold on silver. Returns one (table, rows) row per written table.
    """
    bronze_rows = add_load_time(check_raw_columns(raw), run_time(run_ts))
    return build_layers(
        spark, bronze_rows, silver_with_lineage, lake_dir,
        with_dimensions=with_dimensions, publish_names=publish_names, min_rows=min_rows,
    )


def medallion_refresh(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Full refresh from the feed in ``data_dir``: eight tables, gated gold."""
    return refresh(spark, read_feed(spark, data_dir), run_dir(spark, "medallion"), run_ts)


def silver_fact_kpi_refresh(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Refresh of bronze, silver, fact_sales and kpi_dashboard only, gated."""
    return refresh(
        spark, read_feed(spark, data_dir), run_dir(spark, "silver_fact_kpi"), run_ts, with_dimensions=False
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver, then the fact table and the four keyed dimensions."""
    lake_dir = run_dir(spark, "star")
    silver, _ = write_silver(spark, silver_with_lineage(read_feed(spark, data_dir)), lake_dir)
    counts = []
    for name, df in gold_tables(silver, with_dimensions=True).items():
        if name != KPI:
            counts.append((name, write_parquet(df, f"{lake_dir}/{name}")))
    return written_tables(spark, counts)


def bronze_load(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Writes the bronze table (every feed row plus the load time) and reads it back."""
    bronze, _ = write_bronze(spark, read_feed(spark, data_dir), run_dir(spark, "bronze"), run_time(run_ts))
    return bronze


def managed_tables(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Publishes bronze, silver, fact and KPI tables by name and counts them back by name."""
    lake_dir = run_dir(spark, "managed")
    ts = run_time(run_ts)
    _, _ = write_bronze(spark, read_feed(spark, data_dir), lake_dir, ts)
    publish(spark, BRONZE, f"{lake_dir}/{BRONZE}")
    silver, _ = write_silver(spark, silver_with_lineage(spark.table(BRONZE)), lake_dir)
    publish(spark, SILVER, f"{lake_dir}/{SILVER}")
    for name, df in ((FACT, star.fact_sales(silver)), (KPI, kpis.kpi_dashboard(silver))):
        write_parquet(df, f"{lake_dir}/{name}")
        publish(spark, name, f"{lake_dir}/{name}")
    counts = [(name, spark.table(name).count()) for name in PUBLISHED]
    return written_tables(spark, counts)


# Row counts every refresh must report, in SQL over the raw feed (``txn_feed``).
_COUNT_SELECTS = {
    BRONZE: "SELECT count(*) FROM txn_feed",
    SILVER: "SELECT count(*) FROM silver",
    FACT: "SELECT count(*) FROM silver",
    DIM_CUSTOMER: "SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM silver",
    DIM_PRODUCT: "SELECT count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM silver",
    DIM_REGION: "SELECT count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) FROM silver",
    DIM_DATE: "SELECT count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) FROM silver",
    KPI: "SELECT count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) FROM silver",
}


def _counts_sql(tables) -> str:
    body = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", CAST(({_COUNT_SELECTS[t]}) AS BIGINT) AS \"rows\"" for t in tables
    )
    return with_silver(body)


MEDALLION_REFRESH_SQL = _counts_sql([BRONZE, SILVER, FACT, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, DIM_DATE, KPI])
SILVER_FACT_KPI_REFRESH_SQL = _counts_sql([BRONZE, SILVER, FACT, KPI])
GOLD_STAR_BUILD_SQL = _counts_sql([FACT, DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION, DIM_DATE])
MANAGED_TABLES_SQL = _counts_sql([BRONZE, SILVER, FACT, KPI])
