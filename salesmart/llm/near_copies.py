"""Finds near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two sets can only be that alike if they share a shingle among the rarest fifth
of each. So a document is filed under those shingles alone (its prefix), rarest
first. Rarity comes from counts over all documents in a table of fixed size;
any order gives the same links, a better one only fewer comparisons. Documents
that meet under a shingle are compared unless their sizes, the shingle's place
in each (positional filter), or how their shingles spread over four classes
(suffix filter) already rule the similarity out.

Documents with equal sets are linked at once and stand under a shingle as one.
A group of n copies has n * n links, but its connections need only n: first each
set under a shingle is compared with the most usual of them, whose shingles the
most documents hold. That is the original rather than an edited copy, and copies
are closer to it than to each other. Links found so join components. Then only
documents of different components are still compared, each pair once. Every
connection is found, none is skipped.

Defined cases: a document with fewer than five words has its whole word sequence
as one shingle; one without words, or a null text, has no shingle and no link;
rows with a null id are returned without a component; repeated ids are one
document. Words keep their punctuation; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.sources.shared import stored
from salesmart.llm.words import gram_hashes, mix, split_words, text_blocks

SHINGLE_WORDS = 5
#: Similarity in percent.
ALIKE = 80
#: Counters for shingle frequencies, whatever the size of the corpus, in slices of so many.
COUNTERS, SLICE = 1 << 18, 1 << 14
#: Classes of shingles for the bit sets that pairs are first compared by.
CLASSES = 4096
#: Bits by which tasks tell the documents of pairs from the others.
MARKS = 1 << 23


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes end to end, ordered by text and hash, and each text's first."""
    w = split_words(texts, lower=True)
    grams = gram_hashes(w.hashes, SHINGLE_WORDS)
    text_of = w.text_of
    inside = np.flatnonzero(text_of[SHINGLE_WORDS - 1:] == text_of[:len(grams)]) if len(grams) else np.zeros(0, int)
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = w.counts[short] > i
        whole[more] = mix(whole[more] + w.hashes[w.first[short[more]] + i] + np.uint64(i + 1))
    grams, text_of = np.concatenate([grams[inside], whole]), np.concatenate([text_of[inside], short])
    order = np.lexsort((grams, text_of))
    grams, text_of = grams[order], text_of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
    return grams[new], np.searchsorted(text_of[new], np.arange(len(texts) + 1))


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(COUNTERS - 1)).astype(np.int64)


def _digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of every text's whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(SHINGLE_WORDS)))])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sizes_and_counts(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Every document's number of shingles and hash of its set, and how many documents hold the shingles of each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in text_blocks(batches):
            grams, first = shingle_sets(batch.column("text"))
            counts += np.bincount(_counter(grams), minlength=COUNTERS)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(np.diff(first), pa.int64()), "digest": pa.array(_digests(grams, first)),
                                              "slice": pa.nulls(batch.num_rows, pa.int32()), "counts": pa.nulls(batch.num_rows, pa.binary())})
        if counts.any():
            parts = [c.astype("<i8").tobytes() for c in counts.reshape(-1, SLICE)]
            none = pa.nulls(len(parts), pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": none, "n_shingles": none, "digest": none, "slice": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts)})

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), "<i8") for c in part.column("counts"))
        return pa.table({"slice": part.column("slice")[:1], "counts": pa.array([total.tobytes()])})

    both = stored(docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest bigint, slice int, counts binary"), "shingle-counts")
    summed = both.where("slice IS NOT NULL").select("slice", "counts").groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], "<i8") for r in sorted(summed))])
    return both.where("slice IS NULL").select("doc_id", "n_shingles", "digest"), np.minimum(counts, 2**31 - 1).astype(np.int32)


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per document and shingle of its prefix: ``at`` is its place, ``spread`` the share of each of four classes in 255ths, rounded up,
    ``odd`` is low if many documents hold the set's shingles: minus the mean logarithm of their counts.

    Of equal sets that are read together only one is filed.
    """

    logs = (64 * np.log2(np.maximum(counts, 1))).astype(np.int16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            grams, first = shingle_sets(batch.column("text"))
            size, digests = np.diff(first), _digests(grams, first)
            text_of = np.repeat(np.arange(len(size)), size)
            new = np.zeros(len(size), bool)
            new[np.unique(digests, return_index=True)[1]] = True
            spread = np.zeros(len(size), np.uint32)
            for c in range(4):
                held = np.bincount(text_of[grams >> np.uint64(62) == c], minlength=len(size))
                spread |= (-(-255 * held // np.maximum(size, 1))).astype(np.uint32) << np.uint32(8 * c)
            held = np.concatenate([[0], np.cumsum(logs[_counter(grams)], dtype=np.int64)]) if len(grams) else np.zeros(1, np.int64)
            odd = (held[first[:-1]] - held[first[1:]]) // np.maximum(size, 1)
            order = np.lexsort((grams, counts[_counter(grams)] if len(grams) else grams, text_of))
            at = np.arange(len(grams)) - np.repeat(first[:-1], size)
            kept = new[text_of] & (at < (size - (ALIKE * size + 99) // 100 + 1)[text_of])
            text_of = text_of[kept]
            yield pa.RecordBatch.from_pydict({
                "gram": pa.array(grams[order][kept].view(np.int64)), "digest": pa.array(digests[text_of]), "doc_id": batch.column("doc_id").take(pa.array(text_of)),
                "size": pa.array(size[text_of], pa.int32()), "at": pa.array(at[kept], pa.int32()), "spread": pa.array(spread[text_of].view(np.int32)),
                "odd": pa.array(odd[text_of], pa.int32()),
            })

    return docs.where("doc_id IS NOT NULL").mapInArrow(run, "gram bigint, digest bigint, doc_id bigint, size int, at int, spread int, odd int")


def _may_be_alike(a: str, b: str) -> Column:
    """Length, positional and suffix filters: an upper bound of the overlap against what the similarity needs.

    The positional bound holds at the first shingle that both share, in the order of rarity: alike sets pass there at least.
    """
    need = f"{ALIKE} * ({a}.size + {b}.size)"
    after = f"least({a}.size - {a}.at, {b}.size - {b}.at)"
    share = lambda s, c: f"{s}.size * bigint(shiftright({s}.spread, {8 * c}) & 255) / 255"
    spread = " + ".join(f"least({share(a, c)}, {share(b, c)})" for c in range(4))
    return F.expr(f"100 * least({a}.size, {b}.size) >= {ALIKE} * greatest({a}.size, {b}.size) "
                  f"AND {100 + ALIKE} * ({after}) >= {need} AND {100 + ALIKE} * ({spread}) >= {need}")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are alike.

    First each set is one bit per class of shingles: classes that only one side
    has bound the overlap from above. Only pairs that pass bring their whole sets.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            grams, first = shingle_sets(batch.column("text"))
            held = np.zeros((batch.num_rows, CLASSES), bool)
            held[np.repeat(np.arange(batch.num_rows), np.diff(first)), (grams & np.uint64(CLASSES - 1)).astype(int)] = True
            packed = pa.array([row.tobytes() for row in np.packbits(held, axis=1)], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "size": pa.array(np.diff(first), pa.int64()), "bits": packed})

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = lambda c: np.array([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(c)], np.uint64).reshape(batch.num_rows, CLASSES // 64)
            x, y, n, m = held("x"), held("y"), np.asarray(batch.column("n")), np.asarray(batch.column("m"))
            most = np.minimum(n - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64), m - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array((100 + ALIKE) * most >= ALIKE * (n + m)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            grams, first = shingle_sets(batch.column("text"))
            data = pa.py_buffer(np.ascontiguousarray(grams))
            hashes = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((8 * first).astype(np.int32)), data])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "grams": hashes})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                shared = np.count_nonzero(x[np.minimum(at, len(x) - 1)] == y)
                alike.append(100 * shared >= ALIKE * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    own = stored(_of_pairs(docs, pairs, bits, "doc_id bigint, size bigint, bits binary"), "shingle-bits")
    close = pairs.join(own.toDF("b", "m", "y"), "b").join(own.toDF("a", "n", "x"), "a")
    pairs = stored(close.select("a", "b", "x", "y", "n", "m").mapInArrow(bound, "a bigint, b bigint"), "pairs")
    own = stored(_of_pairs(docs, pairs, sets, "doc_id bigint, grams binary"), "shingle-sets")
    both = pairs.join(own.toDF("b", "y"), "b").join(own.toDF("a", "x"), "a")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _of_pairs(docs: DataFrame, pairs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``run`` over the documents of ``pairs``, where they are read: no text is shuffled.

    The ids are marked in a set of bits of fixed size. A few other documents can have the same bit; they find no pair later.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("place")
    marks = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(place).groupBy(F.expr("place div 64").alias("word"))
    marked = np.zeros(MARKS // 64, np.int64)
    for word, held in marks.agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))")).toLocalIterator():
        marked[word] = held

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            yield batch.filter(pa.array((marked[at >> 6] >> (at & 63)) & 1 == 1))

    return docs.select("doc_id", "text", place).mapInArrow(lambda batches: run(wanted(batches)), schema)


def _equal_sets(sizes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) of documents to that with the least id among those of the same set."""
    same = ["n_shingles", "digest"]
    held = sizes.where("n_shingles > 0 AND doc_id IS NOT NULL")
    repeated = held.groupBy(same).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("high")).where("a < high")
    return held.join(repeated, same).where("a < doc_id").select("a", F.col("doc_id").alias("b"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles and the least id among its direct and indirect near copies."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sizes, counts = _sizes_and_counts(docs)
    # One shuffle serves both the search for the shingles of several sets and the join with them,
    # as long as both sides use the same columns.
    filed = _prefixes(docs, counts).repartition("gram")
    whole = F.struct("odd", "digest", "doc_id", "size", "at", "spread")
    met = filed.groupBy("gram").agg(F.min(whole).alias("h"), (F.count("*") > 2).alias("many"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    met = met.where("low < high").drop("low", "high")
    once = filed.join(met, "gram").groupBy("gram", "h", "many", "odd", "digest", "size", "at", "spread").agg(F.min("doc_id").alias("doc_id"))
    place = ["doc_id", "size", "at", "spread"]
    hub = F.when(F.col("digest") != F.col("h.digest"), F.struct(*(F.col(f"h.{c}").alias(c) for c in place)))
    shared = stored(once.select("gram", "many", hub.alias("h"), F.struct(*place).alias("d")), "shared-shingles")
    pair = lambda a, b: (F.least(f"{a}.doc_id", f"{b}.doc_id").alias("a"), F.greatest(f"{a}.doc_id", f"{b}.doc_id").alias("b"))

    star = stored(shared.where("h IS NOT NULL").where(_may_be_alike("h", "d")).select(*pair("h", "d")).distinct(), "pairs")
    links = stored(_equal_sets(sizes).unionByName(_verified(docs, star)), "links")
    reached = components(links)

    # What is left: documents under one shingle that the first comparisons did not connect. Two alone have been compared.
    named = shared.where("many").select("gram", "d").join(reached.select(F.col("id").alias("i"), "component"), F.col("d.doc_id") == F.col("i"), "left")
    named = stored(named.select("gram", "d", F.coalesce("component", "d.doc_id").alias("c")), "shared-shingles")
    mixed = named.groupBy("gram").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("gram")
    open_ = named.join(mixed, "gram")
    other = open_.select("gram", F.col("d").alias("e"), F.col("c").alias("c2"))
    rest = open_.join(other, "gram").where("d.doc_id < e.doc_id AND c <> c2").where(_may_be_alike("d", "e")).select(*pair("d", "e")).distinct()
    rest = stored(rest.join(star, ["a", "b"], "left_anti"), "pairs")
    every = reached.select(F.col("component").alias("a"), F.col("id").alias("b")).unionByName(_verified(docs, rest))
    found = components(every).select(F.col("id").alias("doc_id"), "component")
    return sizes.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a smaller id; repeated rows stay one row. All columns are kept."""
    classes = near_copy_classes(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy classes of the documents."""
    return near_copy_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
