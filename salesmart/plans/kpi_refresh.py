"""Refresh of every gold KPI table from one written silver table.

Run straight off the raw feed, each KPI would repeat the deduplication
shuffle. Here silver is written once, and every KPI table is an aggregation
over the written silver (a pruned Parquet scan). The KPI writes are
independent jobs and are submitted together. Gates guard the KPIs as they
guard the rest of gold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import kpis
from salesmart.operators.quality import enforce_gates
from salesmart.operators.silver import silver_with_lineage
from salesmart.plans import reports
from salesmart.plans.medallion import write_silver
from salesmart.plans.storage import run_dir, write_parquet, written_tables
from salesmart.sources.tables import read_feed


def kpi_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """Every KPI table, keyed by its table name."""
    dated_year = silver.where(F.col("order_date").isNotNull()).withColumn("year", F.year("order_date"))
    return {
        "kpi_dashboard": kpis.kpi_dashboard(silver),
        "kpi_total_sales": kpis.total_sales(silver),
        "kpi_repeat_customer_pct": kpis.repeat_customer_pct(silver),
        "kpi_repeat_customer_pct_by_region": kpis.repeat_customer_pct(silver, ["region"]),
        "kpi_repeat_customer_pct_by_year": kpis.repeat_customer_pct(dated_year, ["year"]),
        "kpi_avg_basket_size": kpis.avg_basket_size(silver),
        "kpi_avg_basket_size_by_region": kpis.avg_basket_size(silver, ["region"]),
        "kpi_revenue_per_order": kpis.revenue_per_order(silver),
        "kpi_revenue_per_order_by_region": kpis.revenue_per_order(silver, ["region"]),
        "kpi_region_profitability": kpis.region_profitability(silver),
        "kpi_segment_summary": kpis.segment_summary(silver),
        "region_sales_share": kpis.region_sales_share(silver),
        "kpi_regional_growth": kpis.regional_growth(silver),
        "kpi_regional_growth_quarterly": kpis.regional_growth_quarterly(silver),
        "kpi_top_product_margin": kpis.top_product_margin(silver, 10),
        "kpi_top_product_margin_by_region": kpis.top_product_margin_by_region(silver, 5),
        "kpi_churn_risk": kpis.churn_risk(silver),
        "kpi_churn_risk_mix": kpis.churn_risk_mix(silver),
        "kpi_sales_by_month": kpis.sales_by_month(silver),
        "kpi_sales_by_category": kpis.sales_by_category(silver),
        "kpi_daily_sales": kpis.daily_sales(silver),
        "customer_activity": kpis.customer_activity(silver),
    }


def refresh_kpis(spark: SparkSession, silver: DataFrame, lake_dir: str, parallelism: int = 8) -> list[tuple[str, int]]:
    """Gates silver, then writes every KPI table under ``lake_dir``."""
    enforce_gates(silver)
    tables = kpi_tables(silver)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(write_parquet, df, f"{lake_dir}/{name}") for name, df in tables.items()}
        return [(name, futures[name].result()) for name in tables]


def kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver from the feed once, then all KPI tables; returns (table, rows)."""
    lake_dir = run_dir(spark, "kpis")
    silver, _ = write_silver(spark, silver_with_lineage(read_feed(spark, data_dir)), lake_dir)
    return written_tables(spark, refresh_kpis(spark, silver, lake_dir))


def _count_sql(name: str) -> str:
    body = getattr(reports, name.upper() + "_SQL")
    return f"SELECT '{name}' AS \"table\", CAST((SELECT count(*) FROM ({body})) AS BIGINT) AS \"rows\""


KPI_TABLES = [
    "kpi_dashboard", "kpi_total_sales", "kpi_repeat_customer_pct", "kpi_repeat_customer_pct_by_region",
    "kpi_repeat_customer_pct_by_year", "kpi_avg_basket_size", "kpi_avg_basket_size_by_region",
    "kpi_revenue_per_order", "kpi_revenue_per_order_by_region", "kpi_region_profitability",
    "kpi_segment_summary", "region_sales_share", "kpi_regional_growth", "kpi_regional_growth_quarterly",
    "kpi_top_product_margin", "kpi_top_product_margin_by_region", "kpi_churn_risk", "kpi_churn_risk_mix",
    "kpi_sales_by_month", "kpi_sales_by_category", "kpi_daily_sales", "customer_activity",
]

# The row count of each KPI table, from the same computations written in SQL.
KPI_REFRESH_SQL = "\nUNION ALL\n".join(_count_sql(n) for n in KPI_TABLES)
