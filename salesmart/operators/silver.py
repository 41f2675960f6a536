"""Bronze to silver: keep the first arrival per order, then type, default and enrich."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import ISO_DATE, customer_segment, parse_date, parse_measure, revenue
from salesmart.operators.dedup import dedup_orders
from salesmart.schemas import ARRIVAL_ORDER, MEASURE_DEFAULTS, SILVER_COLUMNS


def clean_orders(kept: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Type, default and enrich deduplicated raw orders, row by row.

    quantity, sales and profit become decimal(18,2) (missing or junk text gets
    the default 1, 0 or 0), order_date (written in ``date_format``) a date or null, then revenue and the value
    segment are derived. Text columns stay exactly as delivered and no row is
    dropped. Columns besides the ten order columns (received_at, lineage) pass
    through after the silver columns.
    """
    typed = {c: parse_measure(c, d) for c, d in MEASURE_DEFAULTS.items()}
    typed["order_date"] = parse_date("order_date", date_format)
    out = kept.withColumns(typed)
    out = out.withColumns(
        {
            "revenue": revenue("sales", "quantity"),
            "customer_segment": customer_segment("sales"),
        }
    )
    order = [c for c in SILVER_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in order]
    return out.select(*order, *extra)


def silver_with_lineage(feed: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, date_format: str = ISO_DATE) -> DataFrame:
    """Silver rows plus the feed's lineage columns (src_file, src_row).

    Downstream first/last policies need the full arrival order, so the stored
    silver table keeps the lineage of each kept record.
    """
    kept = dedup_orders(feed, "order_id", order)
    return clean_orders(kept, date_format)


def silver_sales(feed: DataFrame) -> DataFrame:
    """The silver table: one cleaned row per order, in the published columns."""
    return silver_with_lineage(feed).select(*SILVER_COLUMNS)


def add_load_time(df: DataFrame, run_ts) -> DataFrame:
    """Stamp one load time (fixed once per run) on every row."""
    return df.withColumn("ingestion_ts", F.lit(run_ts).cast("timestamp"))
