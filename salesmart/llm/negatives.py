"""Mines hard negatives: for an anchor and each of its positives, the rows of another label that score almost as high.

A positive with score p accepts negatives from a share ``low`` to a share ``high``
of p. The windows of an anchor's positives overlap, so searching each would look at
the same rows again and again. Instead the windows' upper limits cut all scores
into disjoint slots, and only the best few rows of every slot are kept: per block of
rows, then per task before the shuffle, then overall. The rows under a window's
upper limit are those of its slot and of all lower ones. Read from the top, their
merged lists start with the window's answer, which ends at its lower limit.

Anchors and rows meet in blocks, of which only the best rows leave. Scores are inner
products of whole numbers, so they are exact and equal on every machine.

Defined cases: rows with a null id, label or vector, with a null or non-finite
component, or of unusual length take no part. An anchor without another row of its
label, or whose positives score below zero, has no result. Equal scores are ordered
by id. Scores must stay below 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import as_matrix, usable_vectors
from salesmart.sources.shared import stored

#: Rows and anchors of a block.
ROWS, ANCHORS = 4096, 512
_FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Packs rows (``id``, ``label``, ``numbers``, ``limits``) into blocks, ordered by id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size).sort_by("id")
                packed = [part.column("id").to_numpy(), part.column("label").to_numpy(), as_matrix(part.column("numbers")), as_matrix(part.column("limits"))]
                yield pa.RecordBatch.from_pydict({f"{prefix}{k}": pa.array([x.tobytes()], pa.binary()) for k, x in enumerate(packed)})

    return rows.select("id", "label", "numbers", "limits").mapInArrow(run, ", ".join(f"{prefix}{k} binary" for k in range(4)))


def _meet(anchors: DataFrame, rows: DataFrame, best: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """``best`` of every block of anchors with every block of rows.

    The anchors are a set of queries against all rows: what the join brings together are blocks, not rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (dict(id=np.frombuffer(row[p + "0"], np.int64), label=np.frombuffer(row[p + "1"], np.int64), numbers=np.frombuffer(row[p + "2"]),
                             limits=np.frombuffer(row[p + "3"])) for p in "ar")
                a, b = ({k: v.reshape(len(x["id"]), -1) if v.dtype == float else v for k, v in x.items()} for x in (a, b))
                scores = a["numbers"] @ b["numbers"].T
                order = np.argsort(-scores, axis=1, kind="stable")
                anchor, slot, at = best(a, b, np.take_along_axis(scores, order, 1), order)
                found = order[anchor, at]
                yield pa.RecordBatch.from_arrays([pa.array(a["id"][anchor]), pa.array(slot, pa.int32()), pa.array(b["id"][found]), pa.array(scores[anchor, found].astype(np.int64))],
                                                 ["anchor_id", "slot", "id", "score"])

    return rows.crossJoin(anchors).mapInArrow(run, _FOUND)


def _first(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows of each anchor's slots. Spark cuts them per task before it shuffles."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows for each of the ``positives`` best rows of an anchor's label.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``; ``anchor`` picks the anchors. Components are multiplied by ``scale`` and rounded down.
    ``low`` and ``high`` are percentages of the positive's score.
    """
    usable = usable_vectors(rows.where("label IS NOT NULL").select("vec_id", "embedding", F.col("label").cast("bigint"), anchor.alias("wanted")), "vec_id", "embedding")
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = stored(usable.select(F.col("vec_id").cast("bigint").alias("id"), "label", numbers.alias("numbers"), "wanted"), "vectors")
    every = stored(_blocks(whole.withColumn("limits", F.array(F.lit(0.0))), ROWS, "r"), "vector-blocks")
    anchors = whole.where("wanted").drop("wanted")

    def alike(a: dict, b: dict, scores: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
        fit = (b["label"][order] == a["label"][:, None]) & (b["id"][order] != a["id"][:, None])
        i, at = np.nonzero(fit & (np.cumsum(fit, axis=1) <= positives))
        return i, np.zeros(len(i), int), at

    close = _first(_meet(_blocks(anchors.withColumn("limits", F.array(F.lit(0.0))), ANCHORS, "a"), every, alike), positives)
    limits = (F.expr(f"({high} * score - pmod({high} * score, 100)) div 100"), F.expr(f"({low} * score + pmod(-{low} * score, 100)) div 100"))
    close = stored(close.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), limits[0].alias("upper"), limits[1].alias("lower")).where("lower <= upper"), "positives")

    # Limits from the highest down; the last one is repeated so that all anchors have as many, and the lowest score that counts ends the list.
    cuts = close.groupBy("anchor_id").agg(F.sort_array(F.collect_set("upper"), asc=False).alias("cuts"), F.min("lower").alias("least"))
    padded = F.concat("cuts", F.array_repeat(F.element_at("cuts", -1), F.lit(positives) - F.size("cuts")), F.array("least"))
    limited = anchors.join(cuts.select(F.col("anchor_id").alias("id"), padded.cast("array<double>").alias("limits")), "id")

    def slots(a: dict, b: dict, scores: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
        cuts, least = a["limits"][:, :-1], a["limits"][:, -1:]
        other = (b["label"][order] != a["label"][:, None]) & (scores >= least) & (scores <= cuts[:, :1])
        slot, before = np.zeros(scores.shape, np.int8), np.zeros(scores.shape, np.int32)
        held = np.cumsum(other, axis=1, dtype=np.int32)
        for k in range(1, cuts.shape[1]):
            lower = scores <= cuts[:, k:k + 1]
            above = np.max(np.where(lower, 0, held), axis=1, keepdims=True)
            new = lower & (cuts[:, k:k + 1] < cuts[:, k - 1:k])
            slot, before = np.where(new, k, slot), np.where(new, above, before)
        i, at = np.nonzero(other & (held - before <= negatives))
        return i, slot[i, at], at

    best = _first(_meet(_blocks(limited, ANCHORS, "a"), every, slots), negatives)
    # An anchor has a list of so many rows for each positive at most.
    merged = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))).alias("all"))
    under = F.slice(F.filter("all", lambda x: -x["less"] <= F.col("upper")), 1, negatives)
    listed = close.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.filter(under, lambda x: -x["less"] >= F.col("lower"))).alias("at", "row"))
    return listed.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"), "positive_score", (-F.col("row.less")).alias("negative_score"))
