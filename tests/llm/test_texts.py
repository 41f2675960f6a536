"""Text operators against plain Python on small rows. All texts, names and credentials are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import backoff, chat, leaks, near_copies, pages, passages, pieces, privacy, quality, secrets

DOCS = "doc_id bigint, text string, source string, size int, a int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact copies, near copies, a shared passage, and odd rows; some columns clash with inner names."""
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n))
    shared, long = text(60), text(300)
    texts = [None, "", " \n", "one two", "One two", "x " * 90, long, long, *(text(80) for _ in range(8))]
    for _ in range(12):
        changed = long.split()
        changed[rng.randrange(300)] = "new"
        texts.append(" ".join(changed))
    texts += [f"{text(20)} {shared}\n{text(20)}" for _ in range(6)] + [text(4000)]
    return spark.createDataFrame([(i, t, None, 1, 2) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_repeated_passages(docs, texts):
    split = {d: words(t) for d, t in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    for r in passages.without_repeats(docs).collect():
        w = split[r["doc_id"]]
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert (r["text"], r["n_words"], r["n_removed"]) == (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))


@pytest.mark.parametrize("many", [3, 1000])
def test_copies_and_common_passages_are_searched_once(spark, monkeypatch, many):
    monkeypatch.setattr(passages, "MANY_SEGMENTS", many)
    # Texts made up for the test: copies of one text, and one passage within different texts.
    copy = " ".join(f"c{i}" for i in range(200))
    common = [f"p{i}" for i in range(50)]
    made = [copy] * 60 + [" ".join([f"a{n}x{i}" for i in range(40)] + common + [f"b{n}x{i}" for i in range(40)]) for n in range(30)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    listed = passages.listed_passages(passages._keyed(docs))
    assert listed.where("doc_id < 60 and (words is not null or window is not null)").count() == 0
    per_anchor = listed.where("words is not null").groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert (per_anchor or 0) <= many
    removed = {r["doc_id"]: r["n_removed"] for r in passages.without_repeats(docs).collect()}
    assert removed == {i: 200 if i < 60 else 50 for i in range(90)}


def test_near_copies(docs, texts):
    grams = {}
    for d, t in texts.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
        grams[d] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    root = {d: d for d in grams}
    for a, b in combinations(grams, 2):
        if grams[a] and 100 * len(grams[a] & grams[b]) >= 80 * len(grams[a] | grams[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {d: (len(g), root[d]) for d, g in grams.items()}
    assert near_copies.keep_one_each(docs).count() == len(set(root.values()))


def test_back_off_scores_are_normalised(docs, texts):
    held = lambda d: d % 4 == 0
    got = {r["doc_id"]: r for r in backoff.score_texts(docs, F.col("doc_id") % 4 == 0).collect()}
    tokens = {d: [w.lower() for w in words(t)] + ["</s>"] for d, t in texts.items()}
    one, two = Counter(), Counter()
    for d, t in tokens.items():
        if not held(d):
            one.update(t)
            two.update(zip(["</s>", *t], t))
    times = lambda c: np.array([sum(v == r for v in c.values()) for r in range(1, backoff.SMALL + 2)], float)
    kept1, kept2 = (backoff.Discount.good_turing(times(c)) for c in (one, two))
    total = sum(one.values())
    p1 = {w: float(kept1(np.array([c]))[0]) * c / total for w, c in one.items()}
    unknown = 1 - sum(p1.values())
    p2, after = {}, defaultdict(list)
    for (h, w), c in two.items():
        p2[h, w] = float(kept2(np.array([c]))[0]) * c / one[h]
        after[h].append(w)
    weight = {h: (1 - sum(p2[h, w] for w in ws)) / (1 - sum(p1[w] for w in ws)) for h, ws in after.items()}
    for d, t in tokens.items():
        score = sum(math.log10(p2.get((h, w)) or weight.get(h, 1) * p1.get(w, unknown)) for h, w in zip(["</s>", *t], t))
        assert got[d]["score"] == pytest.approx(score) and got[d]["held_out"] == held(d)


def test_pieces_equal_the_library_and_decode_back(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = pieces.load_pieces(pieces.default_model())
    library = SentencePieceProcessor(model_file=pieces.default_model())
    for t in [*texts.values(), "漢字" * 200, "  a  b\n\t", "internationalization" * 40, "<s> <0x41>", "\U0001F600"]:
        assert model.encode(t or "") == library.encode(t or "") and model.decode(model.encode(t or "")) == (t or "")
    encoded = pieces.encode_texts(docs, model)
    assert encoded.where("NOT exact").count() == 0
    assert {r["doc_id"]: r["text"] for r in pieces.decode_ids(encoded, model).collect()} == {d: t or "" for d, t in texts.items()}


def test_chat_round_trip_and_loss(spark):
    rows = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "a<|im_start|>user\nb"), (2, 0, None, None), (2, 0, None, None)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    parts = [r for r in formatted.collect() if r["conv_id"] == 1]
    assert chat.read_turns("".join(r["formatted"] for r in parts)) == [(r[2], r[3]) for r in rows[:2]]
    assert chat.unescape(parts[1]["formatted"][parts[1]["text_start"]:parts[1]["text_end"]]) == rows[1][3]
    assert chat.conversation_digests(formatted).count() == 2


def test_chat_detects_rewritten_turns():
    last_only = lambda turns, leave_open: "".join(f"[{i == len(turns) - 1}{t}]" for i, (_, t) in enumerate(turns))
    assert [s[3] for s in chat.spans([("user", "a"), ("user", "b")], last_only)] == [False, True]


def test_secrets_equal_each_rule_alone(spark):
    found = ["token = abcdefgh12", "Password:'x' password=12345678", "AKIA" + "Q" * 12, "f" * 40, "ghp_" + "a" * 36, "token=short", "tokentoken: aaaaaaaa", None, ""]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")).collect()
    for r in rows:
        text = found[r["doc_id"]] or ""
        expected = sorted((a, k, b) for k, rule in enumerate(secrets.RULES) for a, b in rule.spans(text))
        assert [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] == [(a, secrets.RULES[k].kind, b) for a, k, b in expected]
    assert all(r["secrets"] for r in rows if r["doc_id"] in (0, 1, 2, 3, 4, 6))


def test_leaks_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards sing a quiet song"
    changed = item.replace("quick", "quik").replace("seven", "sevxn")
    docs = spark.createDataFrame([(0, f"so {item}."), (1, f"so {changed.upper()} x"), (2, item[:60]), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "so")], "item_id long, text string")
    assert sorted(map(tuple, leaks.find_leaks(docs, items).collect())) == [(0, 7, 0), (1, 7, 2)]
    assert sorted(r["doc_id"] for r in leaks.drop_leaks(docs, items).collect()) == [2, 3, 4]


def test_pages_keep_layout():
    html = "<head><title>t</title></head><h1>A &amp; B</h1><p>x<p>y<ul><li>1<li>2</ul><table><tr><th>Name<th>N<tr><td>Long name<td>1</table><i hidden>no</i><script>no</script>"
    assert pages.page_text(html) == "A & B\n\nx\n\ny\n\n- 1\n- 2\n\nName       N\nLong name  1"
    assert pages.page_text("") == "" and pages.page_text("<div>" * 5000 + "deep") == "deep"


def test_pages_keep_text_after_stray_quotes():
    assert pages.page_text("""<p><img alt="5" screen">Text <a href='x>y' title=b"c>link</a> and "more"</p><p class="z">end""") == 'Text link and "more"\n\nend'
    assert pages.page_text('<p title="open>still shown') == "still shown"


def test_quality_counts_and_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/labels.parquet")
    forest = quality.fit(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge(docs, forest).where("doc_id % 2 = 1 AND NOT base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_surrogates_are_distinct_and_consistent(spark):
    found = [f"+1 ({100 + i}) 555-77{i:02d}" for i in range(60)] + [f"10.0.{i}.1" for i in range(60)] + [f"ann.{i}@mail{i}.example.com" for i in range(60)]
    docs = spark.createDataFrame([(i, f"see {e} or {e}, Mr John Smith") for i, e in enumerate(found)] + [(999, None), (1000, "")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in privacy.pseudonymise(docs, "key").collect()}
    assert privacy.check_surrogates(docs, "key").count() == 0 and out[999] is None and out[1000] == ""
    for i, e in enumerate(found):
        first, second = re.fullmatch(r"see (.*) or (.*), Mr [A-Z]\w+ [A-Z]\w+", out[i]).groups()
        assert first == second != e and re.sub(r"\d+", "0", first).count("0") == re.sub(r"\d+", "0", e).count("0")


def test_surrogates_for_every_form(spark):
    # Made up for the test: none of these belongs to a person.
    forms = {
        "phone": ["+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "0044 20 7946 0958", "(555)123-4567", "5551234567", "+15551234567", "020 7946 0958"],
        "ip": ["2001:db8::1", "2001:0db8:0:0:0:0:0:1", "10.1.2.3"], "iban": ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819"],
        "id": ["078-05-1120", "AB 12 34 56 C", "12345678Z", "123.456.789-09"], "name": ["Robert Miller", "Виктор Орлов"],
    }
    rows = [(kind, form) for kind, found in forms.items() for form in found]
    docs = spark.createDataFrame([(k, f, f"so {f}, then") for k, f in rows], "kind string, form string, text string")
    docs = docs.withColumn("found", privacy.entities(F.col("text"))).withColumn("told", F.transform("found", privacy.kind_of))
    out = {r["form"]: r for r in privacy.pseudonymise(docs, "key").collect()}
    for kind, form in rows:
        assert (out[form]["found"], out[form]["told"]) == ([form], [kind]) and form not in out[form]["text"]
    assert out["2001:db8::1"]["text"] == out["2001:0db8:0:0:0:0:0:1"]["text"]
    iban = re.sub(r"\W", "", out["DE89 3704 0044 0532 0130 00"]["text"][3:-6])
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    plain = "on 01-02-2024 12:30 at 1700000000, std::vector and 0.123456789"
    assert spark.createDataFrame([(plain,)], "text string").select(F.size(privacy.entities(F.col("text")))).first()[0] == 0


def test_name_forms(spark):
    # Made up for the test: none of these is a person.
    names = {
        "Wei Zhang": "Wei Zhang", "so Aisha Khan said": "Aisha Khan", "JOHN SMITH": "JOHN SMITH", "Smith, John": "Smith, John", "محمد العلي": "محمد العلي",
        "My name is Tolu Adeyemi.": "Tolu Adeyemi", "Regards,\nOle Gunnar": "Ole Gunnar", "Victoria Station": None, "In Paris, Victoria said": None, "I am Here": None,
    }
    docs = spark.createDataFrame([(t,) for t in names], "text string")
    found = {r["text"]: r["found"] for r in docs.select("text", privacy.entities(F.col("text")).alias("found")).collect()}
    assert found == {text: [name] if name else [] for text, name in names.items()}
    assert privacy.check_surrogates(docs, "key").count() == 0


def test_no_two_short_names_share_a_surrogate(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    short = {a + b + c for a in "AEIOU" for b in letters for c in letters} | {name for names in privacy.GIVEN_NAMES for name in names}
    words = spark.createDataFrame([(w,) for w in sorted(short)], "word string").repartition(8)
    assert words.select(privacy._word("key", F.col("word"))).distinct().count() == len(short)


def test_quality_threshold_comes_from_all_labels(spark, monkeypatch):
    # Made up for the test: more good documents than the trees are grown from, each with its own share of symbols.
    monkeypatch.setattr(quality, "TREES", 2)
    monkeypatch.setattr(quality, "TREE_ROWS", 8)
    texts = [(i, " ".join(f"word{i}x{j}" + "#" * (j < i % 50) for j in range(60))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 40 > 0)) for i in range(400)], "doc_id long, quality int")
    forest = quality.fit(docs, labels)
    x = quality._features(quality.rule_counts(pa.array([t for _, t in texts])))
    good = np.array([i % 40 > 0 for i in range(400)])
    assert forest.threshold == pytest.approx(np.quantile(forest.mean_path(x[good]), quality.CLEAN_LOSS))
