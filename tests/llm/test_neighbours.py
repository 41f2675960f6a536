"""Spelling variants, nearest vectors and hard negatives against plain Python on small rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import neighbours
from salesmart.llm.negatives import hard_negatives
from salesmart.llm.neighbours import nearest
from salesmart.llm.spellings import count_words, spelling_variants, variant_groups

VECTORS = "vec_id bigint, embedding array<float>, label int, near int, id string, score int, place int"


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_groups(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (root(w), n, len(near[w]), form.get(w), words.get(form.get(w))) for w, n in words.items()}


def test_every_single_edit_is_found(spark):
    rng = random.Random(5)
    words = {"abcde": 64, "ééééé": 3}
    for _ in range(400):
        w = list(rng.choice(list(words)))
        at = rng.randrange(len(w))
        w[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        if len(w) >= 5:
            words.setdefault("".join(w), rng.choice([3, 3, 4, 9, 20, 50]))
    got = variant_groups(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == expected_groups(words)


def test_words_of_documents(spark):
    texts = [None, "", "123 --", "Straße STRAßE straßE", "letter Letter, letter; leter leters LETTERS", "leter letters letters leter"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == {"straße": 3, "letter": 3, "leter": 3, "letters": 3}
    assert spelling_variants(docs).where("word = 'letter'").first()["n_near"] == 2
    assert spelling_variants(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with many equal ones, ties, repeated rows and rows that take no part."""
    rng = np.random.default_rng(2)
    some = rng.normal(size=(700, 8)).round(2)
    some[100:260] = some[100]
    rows = [(i, v.tolist(), i % 3, 0, "x", 0, 0) for i, v in enumerate(some)]
    odd = [None, [], [0.0] * 8, [1.0] * 7, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(1000 + i, v, 1, 0, "x", 0, 0) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1, 0, "x", 0, 0), (1100, [9.0] * 8, None, 0, "x", 0, 0)] + rows[:5]
    return spark.createDataFrame(rows, VECTORS)


def held(vectors, zero=True):
    rows = {r["vec_id"]: r for r in vectors.collect() if r["vec_id"] is not None and r["embedding"] and len(r["embedding"]) == 8 and None not in r["embedding"]}
    return {i: r for i, r in rows.items() if np.isfinite(r["embedding"]).all() and (zero or any(r["embedding"]))}


def test_nearest_vectors(vectors):
    rows = held(vectors, zero=False)
    ids = np.array(sorted(rows))
    values = np.array([rows[i]["embedding"] for i in ids], float)
    got = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {i for i in rows if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        scores = dict(zip(ids.tolist(), values @ values[ids == q][0]))
        want = sorted((i for i in scores if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert len(found) == 10 and all(s == pytest.approx(scores[i]) for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in found} & set(want))
    assert hits >= 0.95 * 10 * len(got)


def test_fewer_vectors_than_asked_for(vectors):
    few = vectors.where("vec_id < 6")
    assert nearest(few, F.lit(True)).groupBy("query_id").count().select("count").distinct().collect()[0][0] == 5
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_the_graph_improves(spark, vectors, monkeypatch):
    rng = np.random.default_rng(4)
    nodes = spark.createDataFrame([(i, c.as_py()) for i, c in enumerate(neighbours._codes(rng.normal(size=(900, 24))))], "id long, code binary")
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    total = {}
    for rounds in (0, 2):
        monkeypatch.setattr(neighbours, "ROUNDS", rounds)
        total[rounds] = neighbours.neighbour_graph(nodes).agg(F.avg("score")).first()[0]
    assert total[2] > 1.1 * total[0]


def test_hard_negatives(vectors):
    rows = {i: r for i, r in held(vectors).items() if r["label"] is not None}
    ids = np.array(sorted(rows))
    values = np.floor(256 * np.array([rows[i]["embedding"] for i in ids], float)).astype(int)
    want = set()
    for i in ids[ids % 50 == 0]:
        scores = dict(zip(ids.tolist(), (values @ values[ids == i][0]).tolist()))
        order = sorted(scores, key=lambda j: (-scores[j], j))
        for p in [j for j in order if rows[j]["label"] == rows[i]["label"] and j != i][:5]:
            fit = [j for j in order if rows[j]["label"] != rows[i]["label"] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want |= {(int(i), p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(fit[:10])}
    got = Counter(map(tuple, hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()))
    assert set(got) == want and max(got.values()) == 1
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
