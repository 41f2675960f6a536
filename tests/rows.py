"""Small made-up feed rows with the dirt the cleaning rules must handle."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from salesmart.schemas import FEED_SCHEMA

T0 = datetime(2026, 1, 1, 6, 0, tzinfo=timezone.utc)


def feed_rows():
    """Made up for the test: (order_id, ..., sub_category, src_file, src_row, received_at)."""
    rows = [
        # Order 1 arrives twice with different values: the first arrival wins.
        (1, "C1", "P1", "West", "2026-01-01", "2", "500", "50", "Furniture", "Chair", "f1.csv", 2, T0),
        (1, "C9", "P9", "East", "2026-01-09", "9", "9999", "9", "Technology", "Phone", "f2.csv", 2, T0 + timedelta(days=1)),
        (2, "C1", "P1", "West", "2026-01-31", "1", "500.01", "60", "Technology", "Laptop", "f1.csv", 3, T0),
        (3, "C2", "P2", "East", "2026-03-31", "", "1000", None, "Furniture", "Sofa", "f1.csv", 4, T0),
        (4, "C2", "P2", "East", "2026-04-01", "3", "1000.01", "100", "Furniture", "Sofa", "f1.csv", 5, T0),
        (5, "C3", "P3", None, "2026-02-30", "2", "oops", "NaN", "Office Supplies", "Pen", "f1.csv", 6, T0),
        (6, None, "P3", "West", "2026-02-01", "0", "700", "-10", "Office Supplies", "Pen", "f1.csv", 7, T0),
        (7, "C4", "P4", "North", "03/15/2026", "0.5", "0.25", "0", "Office Supplies", "Paper", "f1.csv", 8, T0),
        # Identical copies of one record (same file and line) count once.
        (8, "c4 ", "P5", " North ", "2026-02-02", "two", "#VALUE!", "1.005", "Misc", 'a "quoted", text', "f1.csv", 9, T0),
        (8, "c4 ", "P5", " North ", "2026-02-02", "two", "#VALUE!", "1.005", "Misc", 'a "quoted", text', "f1.csv", 9, T0),
        # Null order ids form one order: the earliest of them is kept.
        (None, "C5", "P6", "NA", "0000-00-00", "1", "-20", "-3", None, None, "f1.csv", 10, T0),
        (None, "C6", "P6", "NA", "2026-01-05", "1", "20", "3", None, None, "f0.csv", 10, T0 + timedelta(hours=1)),
    ]
    return rows


def feed_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else feed_rows(), FEED_SCHEMA)
