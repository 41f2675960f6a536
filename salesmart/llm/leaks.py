"""Finds benchmark items inside documents, also when a few letters were changed.

An item may differ by one edit in ``LETTERS_PER_EDIT`` letters. Cut into one
piece more than that budget, at least one piece of any true copy is untouched:
no distribution of the edits can hit them all. One automaton finds the exact
pieces of all items in a single pass over the text. Around each hit, Myers'
bit-parallel algorithm then gives the item's least edit distance to the text.

Case and runs of blanks do not count. The items are handled in blocks of at most
``BLOCK_LETTERS``, each block with one pass over the documents, so neither the
driver nor a task ever holds a large benchmark whole.

Defined cases: null and empty documents hold no item; items under
``LEAST_LETTERS`` letters are too short to show a leak and match nothing;
repeated items and rows are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import text_blocks

LETTERS_PER_EDIT = 20
LEAST_LETTERS = 20
BLOCK_LETTERS = 4_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def least_distance(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        masks[letter] |= 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus = every, 0
    now = best = len(item)
    for letter in text:
        same = masks.get(letter, 0)
        flat = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(flat | plus) & every, plus & flat
        if up & top:
            now += 1
        elif down & top:
            now -= 1
        up, down = up << 1 & every, down << 1 & every
        same |= minus
        plus, minus = down | ~(same | up) & every, up & same
        best = min(best, now)
    return best


class LeakFinder:
    """The pieces of a block of items, ready to search texts for."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(i, p) for i, text in items if len(p := plain(text)) >= LEAST_LETTERS]
        self.automaton = None

    def __getstate__(self) -> dict:
        return {"items": self.items, "automaton": None}

    def build(self) -> None:
        from ahocorasick import Automaton

        places = defaultdict(list)
        for n, (_, item) in enumerate(self.items):
            pieces = len(item) // LETTERS_PER_EDIT + 1
            cuts = [len(item) * k // pieces for k in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places[item[a:b]].append((n, a, b))
        self.automaton = Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The number of each item that the text holds, with its edits."""
        if not self.items or not text:
            return {}
        if self.automaton is None:
            self.build()
        text, found, tried = plain(text), {}, set()
        for last, where in self.automaton.iter(text):
            for n, a, b in where:
                item = self.items[n][1]
                start, budget = last + 1 - b, len(item) // LETTERS_PER_EDIT
                if found.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                near = text[max(start - budget, 0):start + len(item) + budget]
                edits = 0 if item in near else least_distance(item, near)
                if edits <= min(budget, found.get(n, budget)):
                    found[n] = edits
        return found


def item_blocks(benchmark: DataFrame) -> Iterator[LeakFinder]:
    """The benchmark's items in blocks of bounded size."""
    block, letters = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL").toLocalIterator():
        block.append((item_id, text))
        letters += len(text)
        if letters >= BLOCK_LETTERS:
            yield LeakFinder(block)
            block, letters = [], 0
    if block:
        yield LeakFinder(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it, with the edits between them."""
    schema = "doc_id bigint, item_id bigint, edits bigint"

    def search(finder: LeakFinder) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                rows = [(d, finder.items[n][0], edits) for d, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for n, edits in sorted(finder.find(text).items())]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["doc_id", "item_id", "edits"])

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(search, item_blocks(benchmark)), docs.sparkSession.createDataFrame([], schema))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""

    def without(docs: DataFrame, finder: LeakFinder) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                yield batch.filter(pa.array([not finder.find(text) for text in batch.column("text").to_pylist()], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    return reduce(without, item_blocks(benchmark), docs)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
