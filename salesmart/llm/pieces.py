"""Encodes texts into SentencePiece ids and back, in a bounded window.

The model is a byte-pair model: merging always takes the best-ranked pair, which
leaves exactly one valid segmentation. It can be found from left to right. The
last piece of a prefix is the only piece that its own prefix's last piece can
stand before, so every position keeps one backpointer. Only the positions within
the longest piece's reach can still be extended; when the backpointer paths of
all of them run through one boundary, the ids before it are final and are
committed, and the window moves on. Memory therefore does not grow with a word's
length, and words seen before are taken from a bounded cache.

Ids equal those of the SentencePiece library. Characters without a piece become
byte pieces. Decoding returns the text exactly, except that U+2581 (the model's
own sign for a space) returns as a space.

Defined cases: a null or empty text has no ids; repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import text_blocks

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Most words that one Python worker remembers. Pairs of pieces are few: only those that texts hold.
CACHED = 400_000


@dataclass
class Pieces:
    """A byte-pair vocabulary: ``rank`` orders merges, lower first."""

    ids: dict[str, int]
    rank: dict[str, float]
    byte_ids: list[int]
    longest: int
    #: The pieces letter by letter; the entry "" of a node is the piece that ends there.
    tree: dict
    #: Every two letters that stand side by side in some piece.
    joints: set[str]
    _words: dict[str, tuple[int, ...]] = field(default_factory=dict)
    _pairs: dict[str, dict[str, bool]] = field(default_factory=dict)
    _text: list[bytes] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}, "_pairs": {}, "_text": None}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short string, by merging the best-ranked neighbours in turn."""
        parts = list(text)
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def adjoin(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` (empty at the start) and ``right`` side by side as they are."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def extend(self, text: str, stop: int, last: list[str | None]) -> None:
        """Fills ``last``: the last piece of every prefix that pieces starting before ``stop`` reach."""
        pairs, root = self._pairs, self.tree
        for start in range(stop):
            before = last[start]
            if before is None:
                continue
            follow = pairs.get(before)
            if follow is None:
                follow = pairs[before] = {}
            node, end = root, start
            for letter in text[start:start + self.longest]:
                node = node.get(letter)
                end += 1
                if node is None:
                    if end == start + 1:  # a character without a piece stands alone
                        last[end] = letter
                    break
                piece = node.get("")
                if piece is not None and last[end] is None:
                    fits = follow.get(piece)
                    if fits is None:
                        fits = follow[piece] = self.adjoin(before, piece)
                    if fits:
                        last[end] = piece

    def segments(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each given out as soon as it is final."""
        window = 4 * self.longest
        last: list[str | None] = [""]
        while text:
            last += [None] * (min(len(text), window) + self.longest + 1 - len(last))
            stop = min(len(text), window)
            self.extend(text, stop, last)
            # Paths from every position that a later piece can still follow.
            tips = {p for p in range(stop, len(last)) if last[p] is not None} if stop < len(text) else {stop}
            while len(tips) > 1:
                tip = max(tips)
                tips = (tips - {tip}) | {tip - len(last[tip])}
            common = at = tips.pop()
            if not common:
                window *= 2
                continue
            path = []
            while at:
                path.append(last[at])
                at -= len(last[at])
            yield from reversed(path)
            text, last, window = text[common:], last[common:], 4 * self.longest

    def word(self, text: str) -> tuple[int, ...]:
        known = self._words.get(text)
        if known is None:
            found: list[int] = []
            # No piece spans two letters that no piece has side by side: every path has a boundary there.
            cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.joints]
            if cuts:
                for a, b in zip([0, *cuts], [*cuts, len(text)]):
                    found += self.word(text[a:b])
            else:
                for piece in self.segments(text):
                    i = self.ids.get(piece)
                    found += [i] if i is not None else [self.byte_ids[b] for b in piece.encode()]
            known = tuple(found)
            if len(text) <= 64:
                if len(self._words) >= CACHED:
                    self._words.clear()
                self._words[text] = known
        return known

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if text:
            for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
                ids += self._words.get(word) or self.word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        if self._text is None:
            self._text = [b""] * (max(max(self.ids.values()), *self.byte_ids) + 1)
            for piece, i in self.ids.items():
                self._text[i] = piece.replace(SPACE, " ").encode()
            for byte, i in enumerate(self.byte_ids):
                self._text[i] = bytes([byte])
        return b"".join(map(self._text.__getitem__, ids)).decode("utf-8", "replace")[1:]


def load_pieces(model_file: str) -> Pieces:
    """Reads a byte-pair SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    sample = " ﬁ  x "
    if model.normalize(sample) != SPACE + sample.replace(" ", SPACE) or not all(map(model.is_byte, byte_ids)):
        raise ValueError("only models that keep texts as they are and fall back to bytes are supported")
    if any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError("a piece spans two words")
    joints = {p[i:i + 2] for p in ids for i in range(len(p) - 1)}
    tree: dict = {}
    for piece in ids:
        node = tree
        for letter in piece:
            node = node.setdefault(letter, {})
        node[""] = piece
    return Pieces(ids, {p: -model.get_score(i) for p, i in ids.items()}, byte_ids, max(map(len, ids)), tree, joints)


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Every document's ids, and whether decoding them returns the text exactly; one pass without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            ids, sizes, exact = [], [0], []
            for text in batch.column("text").to_pylist():
                own = pieces.encode(text or "")
                exact.append(pieces.decode(own) == (text or ""))
                ids.append(np.array(own, np.int32))
                sizes.append(sizes[-1] + len(own))
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": lists, "n_ids": pa.array(np.diff(sizes), pa.int64()), "exact": pa.array(exact)})

    schema = "doc_id bigint, ids array<int>, n_ids bigint, exact boolean"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """The texts of encoded documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_pieces(default_model()))
