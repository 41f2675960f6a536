"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Comparing all words with each other is not possible, so they are joined on parts
that such an edit leaves alone. One word of a pair is cut into two disjoint
chunks; an edit hits one of them and leaves the other, at most one place further
left or right. The other word contributes its grams at every place where such a
chunk can lie. Common chunks ("inter") would bring together far too many words,
so the rule is used once more on what is left of the word: of its two parts one is
untouched as well. A word is thus filed under four keys of about three quarters of
its letters each. Every word takes both roles, so each gets all its near words.
A pair is checked at the first key that it shares, and only there.

Defined cases: a null or empty text has no words; a text without letters neither;
repeated documents count again. Only A-Z are lower-cased: ``É`` and ``é`` differ.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.shared import stored

#: Runs of letters, from A to Z and the accented ones of Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Different words that a task counts before it passes them on.
HELD = 500_000


def lower_runs(text: str | None) -> list[str]:
    """The letter runs of a text with A-Z in lower case."""
    return RUN.findall((text or "").encode("utf-8", "replace").translate(_LOWER).decode("utf-8"))


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of the column ``text`` with so many letters and occurrences: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        listed = lambda: pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                held.update(lower_runs(text.as_py()))
                if len(held) > HELD:
                    yield listed()
                    held.clear()
        yield listed()

    counted = docs.select("text").mapInArrow(run, "word string, n bigint").where(F.length("word") >= least_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _untouched(part: int, word: str, size: str, shift: str) -> str:
    """SQL: what is left of a word of ``size`` letters when one of its four parts is taken out.

    With ``shift`` it gives the same letters of a word that is so much longer,
    if the difference lies in that part.
    """
    half, first, third = f"({size} div 2)", f"({size} div 4)", f"({size} div 2 + ({size} - {size} div 2) div 2)"
    return [
        f"left({word}, {third})",
        f"concat(left({word}, {half}), substring({word}, {third} + {shift} + 1))",
        f"concat(left({word}, {first}), substring({word}, {half} + {shift} + 1))",
        f"substring({word}, {first} + {shift} + 1)",
    ][part]


def _key(part: int, word: str, size: str, shift: str) -> Column:
    return F.expr(f"xxhash64({part}, {size}, {_untouched(part, word, size, shift)})")


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs (``word``, ``n``, ``near``, ``near_n``) of words that differ by exactly one edit.

    Words need four letters at least.
    """
    chunks = [F.struct(F.lit(p).alias("part"), _key(p, "word", "length(word)", "0").alias("key")) for p in range(4)]
    grams = [_key(p, "near", f"(length(near) - {s})", str(s)) for p in range(4) for s in ("-1", "0", "1")]
    filed = words.select("word", "n", F.inline(F.array(*chunks)))
    other = words.toDF("near", "near_n").select("near", "near_n", F.explode(F.array(*grams)).alias("key"))
    same = lambda p: " = ".join(_untouched(p, w, "length(word)", s) for w, s in (("word", "0"), ("near", "(length(near) - length(word))")))
    first = " AND ".join(f"NOT (part > {p} AND {same(p)})" for p in range(3))
    return filed.join(other, "key").where(f"levenshtein(word, near, 1) = 1 AND {first}").select("word", "n", "near", "near_n")


def variant_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each of the ``words`` (``word``, ``n``) its usual form and the root of its group.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (of equal
    ones the first in code-point order), if it has ``ratio`` times the word's count,
    and ``form_n`` its count. ``root`` follows the forms to the last.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    groups = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Counts grow along the forms, so they cannot go round. Every round doubles how far a word sees.
    roots = groups.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        on = roots.toDF("root", "next")
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return groups.join(roots.drop("moved"), "word", "left").select("word", F.coalesce("root", "word").alias("root"), "n", "n_near", "form", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The variant groups of all words of ``docs``."""
    return variant_groups(count_words(docs))
