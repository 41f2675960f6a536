"""Run one job from the command line (or with spark-submit).

    python -m salesmart medallion_refresh /lake/raw
    spark-submit salesmart/__main__.py kpi_dashboard /lake/raw --out /lake/reports/kpi

The folder is the job's input: Parquet tables (txn_feed, txn_increment) for
most jobs, a landing folder of CSV files for the ``files`` jobs. The job's
result is printed, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salesmart.plans import analysis, backfill, customers, exports, files, incremental, kpi_refresh, lakehouse, medallion, reports
from salesmart.streaming import feed_stream, files_stream

JOBS = {
    **{name: getattr(reports, name) for name in [
        "dedup_orders", "silver_sales", "coercion_report", "duplicate_orders_audit", "quality_gates",
        "preview_limit", "fact_sales", "dim_customer_distinct", "dim_customer_first", "dim_customer_last",
        "dim_product_distinct", "dim_product_first", "dim_product_last", "dim_date", "dim_date_text",
        "dim_region_sorted", "dim_region_first_seen", "star_view", "kpi_dashboard",
        "kpi_dashboard_known_regions", "kpi_total_sales", "kpi_repeat_customer_pct",
        "kpi_repeat_customer_pct_by_region", "kpi_repeat_customer_pct_by_year", "kpi_avg_basket_size",
        "kpi_avg_basket_size_by_region", "kpi_revenue_per_order", "kpi_revenue_per_order_by_region",
        "kpi_region_profitability", "kpi_segment_summary", "kpi_unique_customers_approx",
        "region_sales_share", "kpi_regional_growth", "kpi_regional_growth_quarterly",
        "kpi_top_product_margin", "kpi_top_product_margin_by_region", "kpi_churn_risk",
        "kpi_churn_risk_mix", "kpi_sales_by_month", "kpi_sales_by_category", "kpi_daily_sales",
        "late_arrival_report", "region_text_variants", "customer_activity", "kpi_dashboard_canonical_regions",
    ]},
    "bronze_load": medallion.bronze_load,
    "medallion_refresh": medallion.medallion_refresh,
    "silver_fact_kpi_refresh": medallion.silver_fact_kpi_refresh,
    "gold_star_build": medallion.gold_star_build,
    "managed_tables": medallion.managed_tables,
    "kpi_refresh": kpi_refresh.kpi_refresh,
    "csv_sink_overwrite": exports.csv_sink_overwrite,
    "gold_csv_export": exports.gold_csv_export,
    "silver_incremental_merge": incremental.silver_incremental_merge,
    "kpi_dashboard_after_merge": incremental.kpi_dashboard_after_merge,
    "medallion_incremental_refresh": lakehouse.medallion_incremental_refresh,
    "customer_churn_prediction": customers.customer_churn_prediction,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "silver_date_backfill": backfill.silver_date_backfill,
    "gold_star_csv_export": exports.gold_star_csv_export,
    "dimension_history": analysis.dimension_history,
    "sales_cube": analysis.sales_cube,
    "price_outlier_review": analysis.price_outlier_review,
    "product_demand_forecast": analysis.product_demand_forecast,
    "bronze_stream_ingest": feed_stream.bronze_stream_ingest,
    "silver_stream_dedup": feed_stream.silver_stream_dedup,
    "kpi_dashboard_stream": feed_stream.kpi_dashboard_stream,
    "bronze_ingest_csv": files.bronze_ingest_csv,
    "feed_header_check": files.feed_header_check,
    "csv_scan_raw": files.csv_scan_raw,
    "csv_scan_typed": files.csv_scan_typed,
    "silver_from_files": files.silver_from_files,
    "medallion_refresh_csv": files.medallion_refresh_csv,
    "csv_stream_ingest": files_stream.csv_stream_ingest,
    "medallion_stream_csv": files_stream.medallion_stream_csv,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one salesmart job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="input folder: Parquet tables, or landed CSV files for file jobs")
    parser.add_argument("--out", help="write the job's result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
