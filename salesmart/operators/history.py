"""Dimensions that keep every past version of a member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dedup import keep_last


def dimension_versions(silver: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Each member's versions with the time from which (included) and up to which (excluded) they are valid.

    What holds at a time of receipt is what the member's last row of that time says; a version
    lasts while that stays the same. Null is one member, and null equals null. Rows are reduced to one
    per member and time before the shuffle, so a member with very many orders counts as one row per delivery.
    """
    rows = silver.select(key, *attributes, "received_at", "src_file", "src_row")
    seen = keep_last(rows, [key, "received_at"], ["src_file", "src_row"])
    in_time = Window.partitionBy(key).orderBy("received_at")
    state = F.struct(*attributes)
    changed = seen.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where("NOT _same")
    until = F.lead("received_at").over(in_time)
    return changed.select(key, *attributes, F.col("received_at").alias("valid_from"), until.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())
