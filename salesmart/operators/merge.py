"""Upsert of a later delivery into silver, by order id.

The merged table equals silver rebuilt from every delivery together: per order
id (null ids are one id) the earliest arrival wins. Existing silver rows keep
their lineage (received_at, src_file, src_row), so the delivery's candidates
can be compared with them by arrival order alone; a silver row is replaced only
when the delivery holds an earlier arrival of that order (a late record).

A delivery is usually small next to silver. Its order ids are counted, and
when they fit under ``max_broadcast_keys`` they are broadcast: silver is then
only scanned and split into untouched rows (anti join) and rows whose order the
delivery touches (semi join); the keep-first shuffle runs over the touched
rows and the delivery alone. A larger delivery is compared with the ids and
arrivals of silver, the only columns of it that are shuffled; silver's whole rows
are then scanned without the few that late records replace. Either way, replaying
the same delivery yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import keep_first
from salesmart.operators.silver import silver_with_lineage
from salesmart.schemas import ARRIVAL_ORDER
from salesmart.sources.shared import stored

MAX_BROADCAST_KEYS = 2_000_000


def merge_delivery(
    silver: DataFrame,
    delivery: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Silver after upserting the raw ``delivery`` (same columns as the feed)."""
    return merge_cleaned(silver, silver_with_lineage(delivery, order), order, max_broadcast_keys)


def merge_cleaned(
    silver: DataFrame,
    incoming: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Silver after upserting ``incoming``, a delivery already reduced to silver rows.

    ``incoming`` is read several times (its ids are counted, broadcast and
    unioned), so a job should pass it as a written table rather than a plan
    that recomputes the delivery's deduplication each time.
    """
    shared = [c for c in silver.columns if c in incoming.columns]
    current, incoming = silver.select(*shared), incoming.select(*shared)
    keys = incoming.select(F.col("order_id").alias("_key"))
    if keys.count() > max_broadcast_keys:
        return _merge_large(current, incoming, order, max_broadcast_keys)
    keys = F.broadcast(keys)
    match = current["order_id"].eqNullSafe(keys["_key"])
    untouched = current.join(keys, match, "left_anti")
    touched = current.join(keys, match, "left_semi")
    winners = keep_first(touched.unionByName(incoming), ["order_id"], order)
    return untouched.unionByName(winners)


def _merge_large(current: DataFrame, incoming: DataFrame, order: Sequence[str], max_broadcast_keys: int) -> DataFrame:
    """Takes new orders and late records from ``incoming``, and all other rows from ``current``."""
    held = current.select(F.col("order_id").alias("_key"), F.struct(*order).alias("_held"))
    both = incoming.join(held, F.col("order_id").eqNullSafe(F.col("_key")), "left")
    taken = stored(both.where(F.col("_held").isNull() | (F.struct(*order) < F.col("_held"))).withColumn("_late", F.col("_held").isNotNull())
                   .drop("_key", "_held"), "merge-taken")
    # Stored by itself, so that its size is known when the join is planned.
    replaced = stored(taken.where("_late").select(F.col("order_id").alias("_key")), "merge-replaced")
    if replaced.count() <= max_broadcast_keys:
        replaced = F.broadcast(replaced)
    kept = current.join(replaced, current["order_id"].eqNullSafe(replaced["_key"]), "left_anti")
    return kept.unionByName(taken.drop("_late"))
