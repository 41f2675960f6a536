"""Rejects junk documents with quality rules and an isolation forest over their statistics.

Each document is described by counts that quality rules use: words, symbols,
capitals, repeated lines and repeated word sequences. Two fixed rules reject a
document outright: fewer than 50 words, or more than half of its words inside
repeated three-word sequences. The rest is judged by an isolation forest: random
splits isolate an unusual document after few steps, so a short mean path means
junk. Labelled documents set the threshold.

Each tree is grown from a few rows drawn from all labelled documents, as the method has it; the
threshold comes from all of them. Scoring is one pass over the documents without a shuffle.

Defined cases: a null text is empty and fails the word rule; with no usable
labels only the two fixed rules apply; repeated rows are judged alike; columns
other than the id and the text pass through ``keep_good`` untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import gram_hashes, hash_slices, split_words, text_blocks
from salesmart.sources.shared import stored

#: Number of trees, and good documents that each is grown from.
TREES, TREE_ROWS = 200, 256
#: Share of junk among the rows a tree is grown from, so that junk stays rare there.
CONTAMINATION = 0.05
#: Most good labelled documents that the threshold may reject.
CLEAN_LOSS = 0.005

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean"


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``first`` positions."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _repeated_words(hashes: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text in three-word windows that the text holds more than once."""
    covered = np.zeros(len(hashes), bool)
    grams = gram_hashes(hashes, 3)
    at = np.flatnonzero(text_of[2:] == text_of[:-2]) if len(grams) else np.zeros(0, int)
    if len(at):
        order = np.lexsort((grams[at], text_of[at]))
        g, t = grams[at][order], text_of[at][order]
        same = (g[1:] == g[:-1]) & (t[1:] == t[:-1])
        again = np.zeros(len(at), bool)
        again[1:] |= same
        again[:-1] |= same
        for i in range(3):
            covered[at[order][again] + i] = True
    return _per_text(covered, first)


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    # A line feed at the very end of a text starts no line of the next text.
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 10) if len(data) else 0)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, text_of = starts[worded], ends[worded], text_of[worded]
    h = hash_slices(data, starts, ends)
    order = np.lexsort((h, text_of))
    again = np.flatnonzero((h[order][1:] == h[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])) + 1
    return np.bincount(text_of[order][again], minlength=len(bounds) - 1)


def rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the quality rules, one value per text."""
    w = split_words(texts)
    byte_first = w.bounds
    in_word = np.zeros(len(w.data) + 1, np.int8)
    np.add.at(in_word, w.starts, 1)
    np.add.at(in_word, w.ends, -1)
    point = (w.data & 0xC0) != 0x80
    is_symbol = np.isin(w.data, np.frombuffer(b"#*$%&|<>", np.uint8))
    letter = (w.data | 0x20) - np.uint8(ord("a")) < 26
    return {
        "n_words": w.counts.astype(np.int64),
        "word_chars": _per_text(point & (np.cumsum(in_word[:-1]) > 0), byte_first),
        "n_symbols": _per_text(is_symbol, byte_first),
        "n_dup_lines": _repeated_lines(w.data, w.bounds, w.starts),
        "n_repeat_words": _repeated_words(w.hashes, w.text_of, w.first),
        "n_capitals": _per_text(letter & (w.data < 97), byte_first),
    }


def _features(c: dict[str, np.ndarray]) -> np.ndarray:
    """Length-free statistics, one row per text: symbols a word, share of capitals, mean word length.

    Repetition is left to the fixed rule: sound documents do repeat a header line.
    """
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([c["n_symbols"] / words, c["n_capitals"] / chars, c["word_chars"] / words], axis=1)


@dataclass
class Forest:
    """Isolation trees as flat arrays, and the mean path length below which a text is junk."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    roots: np.ndarray
    threshold: float = -1.0

    def mean_path(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            live = rows
            while len(live):
                at = node[live]
                live, at = live[self.feature[at] >= 0], at[self.feature[at] >= 0]
                node[live] = self.child[at] + (x[live, self.feature[at]] > self.split[at])
            total += self.path[node]
        return total / max(len(self.roots), 1)


def _unsplit(n: int) -> float:
    """Mean further path in a leaf that still holds ``n`` rows."""
    return 0.0 if n < 2 else 2.0 * (np.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def grow_forest(x: np.ndarray, junk: np.ndarray, seed: int = 7) -> Forest:
    """Grows the trees from labelled rows and sets the threshold on the same rows."""
    rng = np.random.default_rng(seed)
    good, bad = np.flatnonzero(~junk), np.flatnonzero(junk)
    feature, split, child, path, roots = [], [], [], [], []

    def new() -> int:
        for column, value in ((feature, -1), (split, 0.0), (child, 0), (path, 0.0)):
            column.append(value)
        return len(feature) - 1

    for _ in range(TREES if len(good) else 0):
        few = min(len(bad), max(1, round(CONTAMINATION * min(TREE_ROWS, len(good)))))
        rows = np.concatenate([rng.choice(good, min(TREE_ROWS, len(good)), replace=False),
                               rng.choice(bad, few, replace=False) if len(bad) else bad])
        roots.append(new())
        todo = [(roots[-1], rows, 0)]
        while todo:
            node, rows, depth = todo.pop()
            low, high = x[rows].min(axis=0), x[rows].max(axis=0)
            wide = np.flatnonzero(high > low)
            if len(rows) < 2 or not len(wide) or depth >= 10:
                path[node] = depth + _unsplit(len(rows))
                continue
            f = int(rng.choice(wide))
            feature[node], split[node] = f, float(rng.uniform(low[f], high[f]))
            right = x[rows, f] > split[node]
            child[node] = new()
            new()
            todo += [(child[node], rows[~right], depth + 1), (child[node] + 1, rows[right], depth + 1)]
    forest = Forest(*(np.array(a) for a in (feature, split, child, path)), np.array(roots, int))
    if len(good) and len(bad):
        forest.threshold = float(np.quantile(forest.mean_path(x[good]), CLEAN_LOSS))
    return forest


def _rows_for_trees(measured: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows for all trees, drawn from every labelled document in an order that does not depend on storage."""
    rows = []
    for junk in (False, True):
        drawn = measured.where(F.col("junk") == junk).orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(TREES * TREE_ROWS)
        rows += drawn.select("x", "junk").collect()
    rows.sort()
    return np.array([r["x"] for r in rows]).reshape(len(rows), 3), np.array([r["junk"] for r in rows], bool)


def _low_path(measured: DataFrame, forest: Forest, share: float) -> float:
    """The mean path length that ``share`` of all good labelled documents stay below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(batch.num_rows, 3)
            yield pa.RecordBatch.from_pydict({"path": pa.array(forest.mean_path(x))})

    good = measured.where("NOT junk").select("x")
    below, part = divmod(share * (good.count() - 1), 1)
    near = good.mapInArrow(run, "path double").orderBy("path").offset(int(below)).limit(2).collect()
    return float(np.quantile([r["path"] for r in near], part if len(near) > 1 else 0))


def fit(docs: DataFrame, labels: DataFrame) -> Forest:
    """A forest fitted on the labelled documents among ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            c = rule_counts(batch.column("text"))
            usable = ~_base_failed(c)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").filter(pa.array(usable)),
                                              "x": pa.array(list(_features(c)[usable]), pa.list_(pa.float64()))})

    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("bigint"), (F.col("quality") == 0).alias("junk"))
    # Texts are measured where they lie; only the statistics meet the labels.
    features = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(measure, "doc_id bigint, x array<double>")
    measured = stored(features.join(known, "doc_id"), "quality-measures")
    forest = grow_forest(*_rows_for_trees(measured))
    if forest.threshold >= 0:
        forest.threshold = _low_path(measured, forest, CLEAN_LOSS)
    return forest


def _base_failed(c: dict[str, np.ndarray]) -> np.ndarray:
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


def _judge(texts: pa.Array, forest: Forest) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    c = rule_counts(texts)
    failed, path = _base_failed(c), forest.mean_path(_features(c))
    return c, failed, path, ~failed & (path >= forest.threshold)


def judge(docs: DataFrame, forest: Forest) -> DataFrame:
    """Every document's counts, mean path (``anomaly``, lower is odder) and verdict."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            c, failed, path, kept = _judge(batch.column("text"), forest)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: pa.array(c[k], pa.int64()) for k in COUNTS},
                                              "base_failed": pa.array(failed), "anomaly": pa.array(path), "kept": pa.array(kept)})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def keep_good(docs: DataFrame, forest: Forest) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(_judge(batch.column("text"), forest)[3]))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
