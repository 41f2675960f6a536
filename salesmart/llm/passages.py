"""Removes passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document. Every word in a window
whose word sequence also starts anywhere else, in any document, is removed.

Comparing all documents with all others is avoided by sharding on content. Each
window has an anchor, the least hash among its short word sequences, so equal
windows have equal anchors; neighbouring windows mostly share one and form a
segment. Anchors that occur once cannot be in a repeated window. The others'
segments are counted by a hash of their words. A segment with copies is repeated
throughout, so its copies need no search. One sample of each distinct segment
goes to the shard of its anchor, unless the anchor has no other segment. Each
shard builds a compressed FM-index over its samples and streams the same samples
against it: backward search gives, for a window's end, the longest tail that
occurs again. A short tail rules out all windows around it at once, a full one is
a repeated window.

A passage within many different texts gives as many distinct segments at its
edges. Where an anchor has more than ``MANY_SEGMENTS`` of them, their windows are
counted one by one, by a hash of all words, in place of a search. So no task
holds more than that many segments of one anchor, and a shard works in blocks of
about ``BLOCK_BYTES``, cut between anchors.

Defined cases: a null text has no words; a text shorter than a window stays
whole; repeated rows repeat each other's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.fm_index import FmIndex
from salesmart.sources.shared import stored
from salesmart.llm.words import Words, gram_hashes, hash_slices, split_words, text_blocks

WINDOW = 35
#: Long enough that a common line or phrase alone is no anchor.
ANCHOR_WORDS = 14
BLOCK_BYTES = 16 << 20
#: Distinct segments of one anchor that are still searched together.
MANY_SEGMENTS = 1000
#: What is done with a segment, as bits: all of it is repeated, it is searched, its windows are counted.
COPIED, SEARCHED, COUNTED = 1, 2, 4
KEY = ["doc_id", "text_hash"]


def _segments(w: Words) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: text number, anchor, first and last window start (word numbers), anchor's places (2: or more)."""
    none = np.zeros(0, np.int64)
    if len(w.hashes) < WINDOW:
        return none, none, none, none, none
    grams = gram_hashes(w.hashes, ANCHOR_WORDS)
    span, windows = WINDOW - ANCHOR_WORDS + 1, len(w.hashes) - WINDOW + 1
    # The leftmost least gram of each window, by doubling the width that is known.
    at, width = np.arange(len(grams)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[:len(at) - step], at[step:]
        at, width = np.where(grams[right] < grams[left], right, left), width + step
    text_of = w.text_of
    start = np.flatnonzero(text_of[:windows] == text_of[WINDOW - 1:])
    if not len(start):
        return none, none, none, none, none
    anchor = grams[at[start]]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    # One word repeated many times has one anchor throughout: such runs are cut.
    run = np.maximum.accumulate(np.where(new, np.arange(len(start)), 0))
    new |= (np.arange(len(start)) - run) % WINDOW == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return text_of[start[first]], anchor[first].view(np.int64), start[first], start[last], 1 + (at[start[first]] != at[start[last]])


def _words_hash(w: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each segment's words."""
    return hash_slices(w.hashes.view(np.uint8), 8 * first, 8 * (last + WINDOW)).view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        w = split_words(batch.column("text"))
        text, anchor, first, last, times = _segments(w)
        keys = batch.select(KEY).take(pa.array(text))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(anchor), pa.array(_words_hash(w, first, last)), pa.array(times, pa.int32())],
                                         [*KEY, "anchor", "segment", "times"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments that each text's ``wanted`` names: their place, and the words or the window's hash where these are needed."""
    for batch in text_blocks(batches):
        w = split_words(batch.column("text"))
        text, anchor, first, last, _ = _segments(w)
        listed = batch.column("wanted")
        segment, use = (np.asarray(column) for column in listed.flatten().flatten())
        pairs = np.zeros(len(segment) + len(text), [("t", np.int64), ("s", np.int64)])
        pairs["t"] = np.append(np.repeat(np.arange(batch.num_rows), np.asarray(listed.value_lengths())), text)
        pairs["s"] = np.append(segment, _words_hash(w, first, last))
        group = np.unique(pairs, return_inverse=True)[1]
        uses = np.zeros(len(pairs), np.int32)
        np.bitwise_or.at(uses, group[:len(segment)], use)
        uses = uses[group[len(segment):]]

        def rows(text: np.ndarray, anchor: np.ndarray, first: np.ndarray, end: np.ndarray, words: pa.Array | None = None, window: pa.Array | None = None) -> pa.RecordBatch:
            keys = batch.select(KEY).take(pa.array(text))
            return pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(anchor), pa.array(first - w.first[text], pa.int64()), pa.array(end - w.first[text], pa.int64()),
                 pa.nulls(len(text), pa.binary()) if words is None else words, pa.nulls(len(text), pa.int64()) if window is None else window],
                [*KEY, "anchor", "first", "end", "words", "window"])

        at = np.flatnonzero(uses & COPIED)
        yield rows(text[at], anchor[at], first[at], last[at] + WINDOW)
        at = np.flatnonzero(uses & SEARCHED)
        data = w.data.tobytes()
        words = [data[a:b] for a, b in zip(w.starts[first[at]].tolist(), w.ends[last[at] + WINDOW - 1].tolist())]
        yield rows(text[at], anchor[at], first[at], last[at] + WINDOW, words=pa.array(words, pa.binary()))
        if len(at := np.flatnonzero(uses & COUNTED)):
            size = last[at] - first[at] + 1
            start = np.repeat(first[at] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
            at = np.repeat(at, size)
            yield rows(text[at], anchor[at], start, start + WINDOW, window=pa.array(gram_hashes(w.hashes, WINDOW)[start].view(np.int64)))


def repeated_ranges(passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges that repeated windows cover: passage number, first word and end, within these passages."""
    w = split_words(passages.cast(pa.string()))
    size = w.counts
    same = hash_slices(w.hashes.view(np.uint8), 8 * w.first[:-1], 8 * w.first[1:])
    _, sample, group, copies = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    # The index holds each distinct passage once, with a mark between two.
    length = size[sample]
    begin = np.cumsum(length + 1) - length
    symbols = np.zeros(int((length + 1).sum()), np.int64)
    place = np.repeat(begin, length) + np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    source = np.repeat(w.first[sample], length) + place - np.repeat(begin, length)
    symbols[place] = np.unique(w.hashes[source], return_inverse=True)[1] + 1
    index = FmIndex(symbols, WINDOW)

    windows = length - WINDOW + 1
    column = np.arange(int(windows.max()))
    open_ = (column < windows[:, None]) & (copies == 1)[:, None]
    found = (column < windows[:, None]) & (copies > 1)[:, None]
    turn = 0
    while len(live := np.flatnonzero(open_.any(axis=1))):
        # By turns the first, the last and a middle window that is still open.
        left, right = open_[live].argmax(axis=1), len(column) - 1 - open_[live][:, ::-1].argmax(axis=1)
        test = (left, right, (left + right) // 2)[turn % 3]
        test = np.where(open_[live, test], test, left)
        matched = index.repeated_tails(symbols, begin[live] + test + WINDOW, WINDOW)
        again = matched == WINDOW
        # A tail of matched + 1 words is unique, and so is every window that holds it.
        reach = np.where(again, test, test + WINDOW - 1 - matched)
        open_[live] &= (column < test[:, None]) | (column > reach[:, None])
        found[live[again], test[again]] = True
        # Between two repeated windows less than a window apart all words are covered.
        before = np.maximum.accumulate(np.where(found[live], column, -WINDOW), axis=1)
        after = np.minimum.accumulate(np.where(found[live], column, 3 * WINDOW)[:, ::-1], axis=1)[:, ::-1]
        open_[live] &= after - before > WINDOW
        turn += 1
    row, at = np.nonzero(found)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] - at[:-1] > WINDOW)
    first = np.flatnonzero(new)
    row, start, end = row[first], at[first], at[np.append(first[1:], len(at)) - 1] + WINDOW if len(at) else at
    # Every copy of a passage gets the passage's ranges.
    order = np.argsort(group, kind="stable")
    offset = np.cumsum(copies) - copies
    many = copies[row]
    step = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
    return order[np.repeat(offset[row], many) + step], np.repeat(start, many), np.repeat(end, many)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Indexes and searches a sorted partition in blocks cut between anchors."""

    def search(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(block).combine_chunks()
        passage, start, end = repeated_ranges(rows.column("words").combine_chunks())
        keys = rows.select([*KEY, "first"]).take(pa.array(passage)).combine_chunks().to_batches()
        if not keys:
            return None
        first = np.asarray(keys[0].column("first"))
        return pa.RecordBatch.from_arrays([*keys[0].columns[:2], pa.array(first + start), pa.array(first + end)], [*KEY, "first", "end"])

    block, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size > BLOCK_BYTES:
            last = block[-1].column("anchor")[-1].as_py()
            new = np.flatnonzero(np.asarray(batch.column("anchor")) != last)
            cut = int(new[0]) if len(new) else batch.num_rows
            block.append(batch.slice(0, cut))
            if len(new):
                if (out := search(block)) is not None:
                    yield out
                block, size = [], 0
            batch = batch.slice(cut)
            if not batch.num_rows:
                continue
        block.append(batch)
        size += batch.nbytes
    if block and (out := search(block)) is not None:
        yield out


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")


def _same(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
    """Joins on the key, whose id may be null."""
    b = b.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), *(c for c in b.columns if c not in KEY))
    return a.join(b, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), how).drop("_id", "_hash")


def listed_passages(docs: DataFrame) -> DataFrame:
    """Word ranges that may be repeated: surely so without ``words`` and ``window``, else as a search or a count of these tells."""
    anchors = stored(docs.mapInArrow(_anchors, "doc_id bigint, text_hash bigint, anchor bigint, segment bigint, times int"), "anchors")
    again = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    segments = stored(anchors.drop("times").join(again, "anchor"), "segments")
    holder = F.xxhash64(*KEY)
    distinct = segments.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(holder).alias("holder"))
    distinct = distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("others")), "anchor")
    search = F.when(F.col("others") > MANY_SEGMENTS, COUNTED).otherwise(SEARCHED)
    sample = (F.col("holder") == holder) & ((F.col("others") > 1) | (F.col("copies") == 1))
    use = F.when(F.col("copies") > 1, COPIED).otherwise(0) + F.when(sample, search).otherwise(0)
    used = segments.join(distinct, ["anchor", "segment"]).select(*KEY, "segment", use.alias("use")).where("use > 0")
    wanted = used.groupBy(*KEY).agg(F.collect_set(F.struct("segment", "use")).alias("wanted"))
    listed = "doc_id bigint, text_hash bigint, anchor bigint, first bigint, end bigint, words binary, window bigint"
    return stored(_same(docs, wanted, "inner").mapInArrow(_passages, listed), "passages")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges of each document that repeated windows cover (``first``, ``end``); they may overlap."""
    listed = listed_passages(_keyed(docs))
    place = [*KEY, "first", "end"]
    copied = listed.where("words is null and window is null").select(place)
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = listed.where("words is not null").select(*KEY, "anchor", "first", "words").repartition(shards, "anchor").sortWithinPartitions("anchor")
    searched = samples.mapInArrow(_shard, "doc_id bigint, text_hash bigint, first bigint, end bigint")
    windows = listed.where("window is not null")
    again = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    return copied.union(searched).union(windows.join(again, ["anchor", "window"]).select(place))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's kept words, joined by one space, with its numbers of words and of removed words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts, total, removed = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or "").encode().split()
                kept = words
                if ranges:
                    keep = np.ones(len(words), bool)
                    for r in ranges:
                        keep[r["first"]:r["end"]] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                texts.append(b" ".join(kept))
                total.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                              "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    ranges = repeated_passages(docs).groupBy(*KEY).agg(F.collect_set(F.struct("first", "end")).alias("ranges"))
    return _same(_keyed(docs), ranges, "left").mapInArrow(run, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of the words kept."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
