"""Scores texts with a Katz back-off language model of word pairs.

A pair that the training texts hold gets its Good-Turing discounted share of its
first word's count. Any other pair backs off to the second word's own discounted
probability, times a weight that makes the probabilities after each first word
sum to one exactly; a word never seen backs off once more, to the mass that the
known words leave. Texts end with an end token, which also is the context of
their first word.

The corpus is stored once as blocks of texts: a block's distinct words, and its
tokens as numbers into them. Each block asks for the corpus-wide counts of its
distinct words and pairs. Requests are split by key range, so that a shard sums
one range for all blocks; frequent words cost one entry per block, not one per
occurrence. The answers come back in the order asked, without keys. Weights are
summed the same way, and each shard adds them to the texts that need them.

Defined cases: a null or empty text is just its end token; with no training text
every word is unknown and scores 0; repeated rows are scored (and counted) each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.shared import stored
from salesmart.llm.words import mix, split_words, text_blocks

BLOCK_BYTES = 6 << 20
END = np.uint64(1)
#: Counts up to this are discounted by Good and Turing's estimate.
SMALL = 5
WORD, PAIR = 0, 1


def _shards(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Splits sorted keys into equal ranges of the key space."""
    inner = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, inner).tolist(), len(keys)]
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def _packed(values: np.ndarray) -> bytes:
    """Compressed values, after their size in bytes."""
    raw = np.ascontiguousarray(values)
    return raw.nbytes.to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _array(value: pa.Scalar, kind: str) -> np.ndarray:
    packed = value.as_buffer()
    return np.frombuffer(pa.decompress(packed.slice(8), int.from_bytes(packed[:8].to_pybytes(), "little"), "zstd"), kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, equal bytes of all of them together."""
    steps = np.diff(keys.astype("<u8"), prepend=np.uint64(0))
    return _packed(steps.view(np.uint8).reshape(-1, 8).T)


def _keys(value: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(_array(value, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1), dtype=np.uint64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers into their distinct words."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(text_blocks(batches, most=BLOCK_BYTES)):
        w = split_words(batch.column("text"), lower=True)
        tokens = np.full(len(w.hashes) + batch.num_rows, END)
        tokens[np.arange(len(w.hashes)) + w.text_of] = w.hashes
        words, ids = np.unique(tokens, return_inverse=True)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([task << 32 | number], pa.int64()), "doc_id": one(batch.column("doc_id").to_pylist(), pa.int64()),
            "held_out": one(batch.column("held_out").to_pylist(), pa.bool_()), "n_tokens": one((w.counts + 1).tolist(), pa.int64()),
            "words": pa.array([_packed_keys(words)]), "tokens": pa.array([_packed(ids.astype("<u4"))]),
        })


BLOCK = "block bigint, doc_id array<bigint>, held_out array<boolean>, n_tokens array<bigint>, words binary, tokens binary"


class _Block:
    """A stored block, with the distinct pairs of its tokens."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.sizes = np.array(row["n_tokens"].as_py(), np.int64)
        self.held_out = np.array(row["held_out"].as_py(), bool)
        self.words, self.tokens = _keys(row["words"]), _array(row["tokens"], "<u4").astype(np.int64)
        self.text_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.trained = ~self.held_out[self.text_of]
        # Every text ends with the end token, which therefore stands before the next text.
        self.before = np.concatenate([[np.searchsorted(self.words, END)], self.tokens[:-1]])
        keys = mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens])
        self.pairs, self.sample, self.pair_of = np.unique(keys, return_index=True, return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}


def _counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For every block, kind and shard the corpus-wide counts of its keys, twice, plus one for the block that owns the key.

    A row without a block sums up its shard: how many keys occur 1, 2, ... times,
    the distinct keys, and all occurrences.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            b = _Block(row)
            for kind, keys, key_of in ((WORD, b.words, b.tokens), (PAIR, b.pairs, b.pair_of)):
                own = np.bincount(key_of[b.trained], minlength=len(keys)).astype("<u4")
                for shard, part in _shards(keys, shards):
                    yield pa.RecordBatch.from_pydict({"kind": pa.array([kind], pa.int32()), "shard": pa.array([shard], pa.int32()), "block": pa.array([row["block"].as_py()], pa.int64()),
                                                      "keys": pa.array([_packed_keys(keys[part])]), "counts": pa.array([_packed(own[part])])})

    def answer(asked: pa.Table) -> pa.Table:
        parts = [_keys(k) for k in asked.column("keys")]
        keys, owner, key_of = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        total = np.bincount(key_of, np.concatenate([_array(c, "<u4") for c in asked.column("counts")])).astype(np.uint64)
        out = total[key_of] * np.uint64(2)
        out[owner] += np.uint64(1)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        seen = total[total > 0].astype(np.int64)
        summary = [*np.bincount(np.minimum(seen, SMALL + 2), minlength=SMALL + 2)[1:SMALL + 2], len(seen), seen.sum()]
        return pa.table({
            "kind": pa.array([asked.column("kind")[0].as_py()] * (len(parts) + 1), pa.int32()), "shard": pa.array([asked.column("shard")[0].as_py()] * (len(parts) + 1), pa.int32()),
            "block": pa.concat_arrays([*asked.column("block").chunks, pa.nulls(1, pa.int64())]),
            "totals": pa.array([*map(_packed, np.split(out, cuts)), _packed(np.array(summary, "<u8"))]),
        })

    asked = blocks.mapInArrow(ask, "kind int, shard int, block bigint, keys binary, counts binary")
    return stored(asked.groupBy("kind", "shard").applyInArrow(answer, "kind int, shard int, block bigint, totals binary"), "counts")


@dataclass
class Discount:
    """What share of its count a word or pair keeps, by count; larger counts lose as much as count ``SMALL``."""

    kept: np.ndarray

    def __call__(self, count: np.ndarray) -> np.ndarray:
        lost = SMALL * (1 - self.kept[SMALL])
        return np.where(count <= SMALL, self.kept[np.minimum(count, SMALL)], 1 - lost / np.maximum(count, 1))

    @classmethod
    def good_turing(cls, times: np.ndarray) -> Discount:
        """From how many keys occur 1, 2, ... ``SMALL`` + 1 times; half a count is lost where that says nothing sound."""
        r = np.arange(1, SMALL + 1)
        with np.errstate(all="ignore"):
            rest = (SMALL + 1) * times[SMALL] / times[0]
            kept = ((r + 1) * times[1:] / (r * times[:-1]) - rest) / (1 - rest)
        plain = 1 - 0.5 / r
        return cls(np.concatenate([[0.0], np.where((kept > 0.02) & (kept < 1), kept, plain)]))


@dataclass
class Model:
    """The model's corpus-wide numbers; counts of words and pairs stay in tables."""

    tokens: int
    known: int
    word: Discount
    pair: Discount
    unknown: float = 1.0

    def word_share(self, count: np.ndarray) -> np.ndarray:
        """Probability of words by their counts; all unknown words together have ``unknown``."""
        return np.where(count > 0, self.word(count) * count / max(self.tokens, 1), self.unknown)


def _model(counts: DataFrame) -> Model:
    """Sums the shards' summaries; the rows are as many as the shards, the sums have a fixed size."""

    def add(part: pa.Table) -> pa.Table:
        total = sum(_array(t, "<u8").astype(np.int64) for t in part.column("totals"))
        return pa.table({"kind": part.column("kind")[:1], "totals": pa.array([total.tolist()], pa.list_(pa.int64()))})

    rows = counts.where("block IS NULL").select("kind", "totals").groupBy("kind").applyInArrow(add, "kind int, totals array<bigint>").collect()
    sums = {r["kind"]: np.array(r["totals"], float) for r in rows}
    none = np.zeros(SMALL + 3)
    word, pair = sums.get(WORD, none), sums.get(PAIR, none)
    model = Model(int(word[-1]), int(word[-2]), Discount.good_turing(word[:SMALL + 1]), Discount.good_turing(pair[:SMALL + 1]))
    if model.tokens:
        # What all known words lose: by small counts, and the same amount for each larger one.
        r = np.arange(1, SMALL + 1)
        small = word[:SMALL]
        lost = (small * r * (1 - model.word.kept[1:])).sum() + (word[-2] - small.sum()) * SMALL * (1 - model.word.kept[SMALL])
        model.unknown = float(lost / model.tokens)
    return model


PART = "shard int, block bigint, keys binary, sums binary, asked binary, askers binary, docs array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint, n_known: bigint, base: double, score: double>>"
SCORED = "block bigint, text int, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"


def _scored_parts(model: Model, shards: int):
    """Scores a block's texts as far as its counts go, and passes on what concerns back-off weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("keys", "sums", "asked", "askers")), ("docs", pa.list_(pa.struct(
            [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])))])
        for row in _rows(batches):
            b = _Block(row)
            got = sorted(((a["kind"].as_py(), a["shard"].as_py(), a["totals"]) for a in row["answers"]), key=lambda a: a[:2])
            word, pair = (np.concatenate([_array(t, "<u8") for k, _, t in got if k == kind]).astype(np.int64) for kind in (WORD, PAIR))
            word, own, pair = word >> 1, pair & 1 == 1, pair >> 1
            share, first, second = model.word_share(word), b.before[b.sample], b.tokens[b.sample]
            seen = pair > 0
            star = model.pair(pair) * pair / np.maximum(word[first], 1)
            # A pair that was seen is scored now; any other needs its first word's weight.
            log = np.log10(np.where(seen, star, share[second]))
            count, n = word[b.tokens], len(b.sizes)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.known + 1)))
            add = lambda values: np.bincount(b.text_of, values, n)
            docs = zip(row["doc_id"].as_py(), b.held_out.tolist(), b.sizes.tolist(), add(count > 0).astype(int).tolist(), add(base).tolist(), add(log[b.pair_of]).tolist())
            names = ("doc_id", "held_out", "n_tokens", "n_known", "base", "score")
            block = row["block"].as_py()
            out = [{"shard": block % shards, "block": block, "docs": [dict(zip(names, d)) for d in docs]}]
            mine = own & seen
            sums = np.stack([np.bincount(first[mine], star[mine], len(word)), np.bincount(first[mine], share[second[mine]], len(word))], axis=1)
            needing = np.flatnonzero(~seen[b.pair_of] & (word[b.before] > 0))
            needing = needing[np.argsort(b.before[needing], kind="stable")]
            asked, askers = b.words[b.before[needing]], b.text_of[needing].astype("<u4")
            has = np.flatnonzero(sums[:, 0] > 0)
            summed, wanted = dict(_shards(b.words[has], shards)), dict(_shards(asked, shards))
            for shard in summed.keys() | wanted.keys():
                s, a = summed.get(shard, slice(0)), wanted.get(shard, slice(0))
                out.append({"shard": shard, "block": block, "keys": _packed_keys(b.words[has[s]]), "sums": _packed(sums[has[s]].T), "asked": _packed_keys(asked[a]), "askers": _packed(askers[a])})
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _add_weights(parts: pa.Table) -> pa.Table:
    """Back-off weights of one shard's words, added up for the texts that asked for them."""
    out = {name: [] for name in ("block", "text", "doc_id", "held_out", "n_tokens", "n_known", "base", "score")}
    rows = [r for batch in parts.to_batches() for r in _rows([batch])]
    keys = np.concatenate([np.zeros(0, "<u8"), *(_keys(r["keys"]) for r in rows if r["keys"].is_valid)])
    sums = np.concatenate([np.zeros((0, 2)), *(_array(r["sums"], "<f8").reshape(2, -1).T for r in rows if r["sums"].is_valid)])
    keys, key_of = np.unique(keys, return_inverse=True)
    star, low = (np.bincount(key_of, sums[:, i], len(keys)) for i in range(2))
    weight = np.log10(np.maximum(1 - star, 1e-300) / np.maximum(1 - low, 1e-300))
    for r in rows:
        block = r["block"].as_py()
        if r["docs"].is_valid:
            for i, d in enumerate(r["docs"].as_py()):
                for name, value in {"block": block, "text": i, **d}.items():
                    out[name].append(value)
        elif len(asked := _keys(r["asked"])):
            text, text_of = np.unique(_array(r["askers"], "<u4"), return_inverse=True)
            total = np.bincount(text_of, weight[np.searchsorted(keys, asked)])
            for name, values in {"block": [block] * len(text), "text": text.tolist(), "score": total.tolist()}.items():
                out[name] += values
            for name in ("doc_id", "held_out", "n_tokens", "n_known", "base"):
                out[name] += [None] * len(text)
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text with a model of those that are not ``held_out``.

    ``base`` is the score of plain word frequencies with a tenth of a count added.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text")
    blocks = stored(marked.mapInArrow(_encode, BLOCK), "blocks")
    counts = _counts(blocks, shards)
    model = _model(counts)
    answers = counts.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("kind", "shard", "totals")).alias("answers"))
    parts = blocks.join(answers, "block").mapInArrow(_scored_parts(model, shards), PART)
    scored = parts.groupBy("shard").applyInArrow(_add_weights, SCORED).groupBy("block", "text")
    whole = scored.agg(*(F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base")), F.sum("score").alias("score"))
    return whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document, from a model of nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
