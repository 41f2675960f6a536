"""Keep-first and keep-last selection per key, in an explicit arrival order.

Spark tables have no row order, so "first" is always defined by ordering
columns. The selection is ``row_number() over (partition by key order by ...) = 1``.
Spark plans it with a partial window-group limit before the shuffle: every map
task first keeps only its best row per key, so a hot key (the guest customer,
or every null order id) reaches the shuffle as one row per task and no task
ever holds a whole group. Columns that later steps do not use are pruned
through the window down to the Parquet scan.

Orders are another matter: nearly all have one record. :func:`dedup_orders` takes that early
step only where an order may have very many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import ARRIVAL_ORDER


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool) -> DataFrame:
    keys = list(keys)
    ranks: list[Column] = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ranks)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def keep_first(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per distinct key (null is one key): the row first in ``order``.

    Rows tied on ``order`` must be identical (the feed promises that two records
    with the same file and line are copies), so the choice among them is free.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=False)


def keep_last(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per distinct key (null is one key): the row last in ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, last=True)


#: Orders are dealt into so many groups by a hash of their key to find those with very many records.
GROUPS = 1 << 16
#: Records in a group from which on its orders are reduced before the shuffle.
CROWDED = 100_000


def by_crowding(rows: DataFrame, key: str, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose key can have few records only, and those whose key may have more than ``crowded``.

    All records of a key are in one part. ``rows`` is read up to three times, so it should be a stored table.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    large = F.broadcast(grouped.groupBy("_group").count().where(F.col("count") > crowded).select("_group"))
    few, many = (grouped.join(large, "_group", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return few, many


def dedup_orders(feed: DataFrame, key: str = "order_id", order: Sequence[str] = ARRIVAL_ORDER, crowded: int = CROWDED) -> DataFrame:
    """The first arriving record of each order, every value left as delivered.

    Most orders have one record, so there is nothing to leave out before the shuffle, and
    sorting whole records there would only fill memory and disk. They are sorted after it.
    Only orders that may have very many records, such as all null ids, are reduced first.

    Idempotent: applied to its own output it returns the same rows.
    """
    few, many = by_crowding(feed, key, crowded)
    return keep_first(few.unionByName(keep_first(many, key, order)).repartition(key), key, order)
