"""Approximate nearest neighbours by inner product, with a graph that improves itself.

Every vector keeps a list of near others. The first lists come from blocks of
vectors that lie next to each other in a random direction. Then neighbours of
neighbours are likely neighbours (NN-descent): in each round a vector introduces
those that it lists, or that list it, to one another, and each keeps the best it
has met. A round is a few joins, whose size follows the number of vectors.

A search walks this graph for all queries at once. A query holds a pool of the best
vectors it has seen, joins the best not yet visited with their lists, and stops
when the whole pool is visited. Lists hold the neighbours' vectors in one byte a
component, so a visit needs no further look-up; the last candidates are scored anew
on the given vectors, in doubles.

Equal vectors are one node of the graph, however many there are: as they tie, only
the first ``k + 1`` of their ids can be in a result.

Defined cases: vectors that are null, zero, of unusual length or hold null or
non-finite components take no part, nor do rows with a null id; rows with the same id count
once. With fewer than ``k`` other vectors all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import as_matrix, usable_vectors
from salesmart.sources.shared import stored

#: Length of a vector's list, and rounds of improvement.
LISTED, ROUNDS = 32, 3
#: Random directions for the first lists, the vectors of a block, and how many of them each takes over.
DIRECTIONS, BLOCK, FIRST = 6, 512, 12
#: Neighbours that a vector introduces to one another in a round, and how many of them each takes over.
MET, TAKEN = 32, 8
#: A query's pool, and how many of it are visited in one round.
POOL, VISITS = 320, 128
_EDGES = "id bigint, near bigint, score float"


def _codes(vectors: np.ndarray) -> pa.Array:
    """Vectors as a scale and one byte for each component."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    packed = np.concatenate([scale.astype("<f4").view(np.int8), whole], axis=1)
    return pa.array([row.tobytes() for row in packed], pa.binary())


def _decoded(codes: pa.Array) -> np.ndarray:
    if not len(codes):
        return np.zeros((0, 0), np.float32)
    at = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1]
    packed = np.frombuffer(codes.buffers()[2], np.int8)[at[0]:at[-1]].reshape(len(codes), -1)
    return packed[:, 4:].astype(np.float32) * np.ascontiguousarray(packed[:, :4]).view("<f4")


def _edges(ids: np.ndarray, near: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.int64()), pa.array(scores, pa.float32())], ["id", "near", "score"])


def _best(edges: DataFrame, most: int) -> DataFrame:
    """Every id's nearest, each once."""
    once = edges.repartition("id").groupBy("id", "near").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
    return once.withColumn("place", place).where(F.col("place") <= most).drop("place")


def _introduced(ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, most: int) -> pa.RecordBatch:
    """Scores members of groups (first axis) with each other; each gets its best, if above its floor. Id -1 is an empty place."""
    scores = vectors @ vectors.transpose(0, 2, 1)
    scores[(ids[:, :, None] == ids[:, None, :]) | (ids < 0)[:, None, :] | (ids < 0)[:, :, None]] = -np.inf
    most = min(most, ids.shape[1])
    best = np.argpartition(-scores, most - 1, axis=2)[:, :, :most]
    scores = np.take_along_axis(scores, best, 2)
    group, member, at = np.nonzero(scores > floors[:, :, None])
    return _edges(ids[group, member], ids[group, best[group, member, at]], scores[group, member, at])


def _first_lists(nodes: DataFrame) -> DataFrame:
    """Neighbours within blocks of vectors that follow each other in some random direction."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _decoded(batch.column("code"))
            for d in range(DIRECTIONS if len(vectors) else 0):
                along = vectors @ np.random.default_rng(d).normal(size=vectors.shape[1]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(along), d), pa.int32()), pa.array(along, pa.float32()), batch.column("id"), batch.column("code")], ["way", "along", "id", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = batch.column("way").to_numpy()
            for way in np.unique(ways):
                a, end = np.searchsorted(ways, [way, way + 1])
                for a in range(a, end, BLOCK):
                    part = batch.slice(a, min(BLOCK, end - a))
                    ids = part.column("id").to_numpy()[None]
                    yield _introduced(ids, _decoded(part.column("code"))[None], np.full(ids.shape, -np.finfo(np.float32).max), FIRST)

    placed = nodes.mapInArrow(place, "way int, along float, id bigint, code binary")
    parts = nodes.count() * DIRECTIONS // (8 * BLOCK) + 1
    return placed.repartitionByRange(parts, "way", "along").sortWithinPartitions("way", "along").mapInArrow(compare, _EDGES)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cuts batches that are sorted by ``key`` only between its values."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        keys = batch.column(key).to_numpy()
        cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _improved(nodes: DataFrame, edges: DataFrame, turn: int) -> DataFrame:
    """One round: what each vector's neighbours, in both directions, find among one another."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "host"):
            _, first, group = np.unique(batch.column("host").to_numpy(), return_index=True, return_inverse=True)
            at = np.arange(len(group)) - first[group]
            vectors = _decoded(batch.column("code"))
            shape = (len(first), at.max() + 1)
            ids, floors, held = np.full(shape, -1), np.zeros(shape, np.float32), np.zeros((*shape, vectors.shape[1]), np.float32)
            ids[group, at], floors[group, at], held[group, at] = batch.column("id").to_numpy(), batch.column("floor").to_numpy(), vectors
            yield _introduced(ids, held, floors, TAKEN)

    both = edges.select(F.col("id").alias("host"), F.col("near").alias("id")).unionByName(edges.select(F.col("near").alias("host"), "id"))
    some = F.row_number().over(Window.partitionBy("host").orderBy(F.xxhash64("id", F.lit(turn)), "id"))
    guests = both.withColumn("place", some).where(F.col("place") <= MET).select("host", "id")
    lowest = F.when(F.count("*") >= LISTED, F.min("score")).otherwise(-np.finfo(np.float32).max.item())
    known = nodes.join(edges.groupBy("id").agg(lowest.cast("float").alias("floor")), "id")
    met = guests.join(known, "id").unionByName(known.withColumn("host", F.col("id")))
    return met.select("host", "id", "code", "floor").repartition("host").sortWithinPartitions("host").mapInArrow(introduce, _EDGES)


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Lists of near vectors (``id``, ``near``, ``score``) for ``nodes`` (``id``, ``code``)."""
    edges = stored(_best(_first_lists(nodes), LISTED), "neighbours")
    for turn in range(ROUNDS):
        edges = stored(_best(edges.unionByName(_improved(nodes, edges, turn)), LISTED), "neighbours")
    return edges


def _search(nodes: DataFrame, edges: DataFrame, queries: DataFrame) -> DataFrame:
    """The pools (``id``, ``near``, ``score``, ``place``) of ``queries``, a column of node ids, after walking the graph."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            of = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            near, codes = lists.flatten().flatten()
            scores = np.einsum("ij,ij->i", _decoded(codes), _decoded(batch.column("code"))[of]) if len(of) else np.zeros(0)
            ids = batch.column("id").to_numpy()[of]
            new = (scores > batch.column("floor").to_numpy()[of]) & (near.to_numpy() != ids)
            yield _edges(ids[new], near.to_numpy()[new], scores[new])

    coded = edges.join(nodes.toDF("near", "code"), "near")
    graph = stored(coded.groupBy(F.col("id").alias("near")).agg(F.collect_list(F.struct(F.col("near").alias("to"), "code")).alias("lists")), "neighbour-graph")
    asked = stored(queries.join(nodes, "id"), "queries")
    by_query = Window.partitionBy("id")
    found = edges.join(asked.select("id"), "id", "left_semi").withColumn("new", F.lit(True))
    while True:
        once = found.repartition("id").groupBy("id", "near").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        pool = once.withColumn("place", F.row_number().over(by_query.orderBy(F.desc("score"), "near"))).where(F.col("place") <= POOL)
        lowest = F.when(F.count("*").over(by_query) >= POOL, F.min("score").over(by_query)).otherwise(-np.finfo(np.float32).max.item())
        turn = F.col("new") & (F.sum(F.col("new").cast("int")).over(by_query.orderBy("place")) <= VISITS)
        pool = stored(pool.select("*", lowest.cast("float").alias("floor"), turn.alias("now")), "pools")
        now = pool.where("now").select("id", "near", "floor")
        if now.isEmpty():
            return pool.select("id", "near", "score", "place")
        seen = now.join(asked, "id").join(graph, "near").select("id", "code", "floor", "lists").mapInArrow(visit, _EDGES)
        found = pool.select("id", "near", "score", (F.col("new") & ~F.col("now")).alias("new")).unionByName(seen.withColumn("new", F.lit(True)))


def nearest(rows: DataFrame, wanted: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``wanted`` picks.

    ``rows`` have ``vec_id`` and ``embedding``. Equal scores are ordered by id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _codes(as_matrix(batch.column("vector")))], ["id", "code"])

    usable = usable_vectors(rows.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"), wanted.alias("wanted")), "id", "vector")
    usable = stored(usable.where(F.exists("vector", lambda x: x != 0)), "vectors")
    # The least id stands for all equal vectors.
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), "distinct-vectors")
    nodes = stored(distinct.mapInArrow(encode, "id bigint, code binary"), "vector-codes")
    asked = stored(usable.where("wanted").select(F.col("id").alias("query_id"), "vector").join(distinct, "vector").select("query_id", "id"), "queries")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = usable.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1).withColumnRenamed("id", "vec_id")
    equal = first.join(distinct.withColumnRenamed("id", "near"), "vector").select("near", "vec_id")

    queries = asked.select("id").distinct()
    pools = _search(nodes, neighbour_graph(nodes), queries).where(F.col("place") <= 3 * k).select("id", "near")
    pools = pools.unionByName(queries.select("id", F.col("id").alias("near")))
    both = pools.join(distinct.toDF("near", "y"), "near").join(distinct.toDF("id", "x"), "id")
    product = F.aggregate(F.zip_with("x", "y", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda a, b: a + b)
    scored = both.select("id", "near", product.alias("score")).join(equal, "near")
    order = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id"))
    best = scored.withColumn("place", order).where(F.col("place") <= k + 1)
    lists = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("all"))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    listed = asked.join(lists, "id").select("query_id", F.posexplode(others).alias("at", "row"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", "row.score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest of every twentieth vector."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
