"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten order columns every raw delivery carries, in their canonical order.
RAW_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "order_date",
    "quantity",
    "sales",
    "profit",
    "category",
    "sub_category",
]

# Arrival order of feed records: the first arrival of an order wins.
ARRIVAL_ORDER = ["received_at", "src_file", "src_row"]

# Lineage columns of the Parquet point-of-sale feed.
FEED_LINEAGE = ["src_file", "src_row", "received_at"]

MONEY = DecimalType(18, 2)

# Raw feed as delivered: every order column but the key is raw text.
FEED_SCHEMA = StructType(
    [StructField("order_id", LongType())]
    + [StructField(c, StringType()) for c in RAW_COLUMNS[1:]]
    + [
        StructField("src_file", StringType()),
        StructField("src_row", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

# Silver columns, in order (lineage columns are kept after these).
SILVER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "order_date",
    "quantity",
    "sales",
    "profit",
    "category",
    "sub_category",
    "received_at",
    "revenue",
    "customer_segment",
]

# The nine columns of the gold fact table.
FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "order_date",
    "quantity",
    "sales",
    "profit",
    "revenue",
]

# Defaults for measures that are missing or unparseable.
MEASURE_DEFAULTS = {"quantity": 1, "sales": 0, "profit": 0}
