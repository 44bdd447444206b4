"""Operators on small rows made for the tests, against brute force, round trips and held-out rows."""

import os
import random
from base64 import b64encode
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chartscope.llm import graph_search
from chartscope.llm.decontamination import contaminated, without_benchmark
from chartscope.llm.graph_search import nearest_neighbours
from chartscope.llm.language_id import learn_languages
from chartscope.llm.line_dedup import repeated_lines, without_repeated_lines
from chartscope.llm.near_duplicates import near_duplicates
from chartscope.llm.packing import best_fit, pack_documents
from chartscope.llm.pii import personal_spans
from chartscope.llm.sharding import balanced_shards
from chartscope.llm.token_files import from_planes, read_token_digests, to_planes, write_token_files
from chartscope.llm.tokens import TextEncoder
from chartscope.llm.url_filter import BloomCascade, Rule, judge_urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, kept string, component_id string, length string"
ODD = [None, "", " \n\t", "one", "One two. Three?", "x" * 300_000, "é́ ß İ <|endoftext|> 12.5% don't", "a b c d e f"]


@pytest.fixture
def words():
    rng = random.Random(3)
    return lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n))


def frame(spark, texts, start=0):
    """Documents of the given texts, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i + start, t, "en", "k", "c", "l") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_match_brute_force(spark, words):
    texts = list(ODD)
    for _ in range(25):
        base = words(60).split()
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[random.Random(len(texts)).randrange(60)] = words(1)
            texts.append(" ".join(copy))

    def shingles(text):
        own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            break
    rows = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == least
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


@pytest.mark.parametrize("centre", ["short", "long", "middle"])
def test_copies_that_only_resemble_their_source_form_one_group(spark, centre):
    """1,500 texts with 3/4 of their words in common with one source, but far less with each other."""
    source, rng, texts = [f"s{i}" for i in range(280 if centre == "long" else 204)], random.Random(centre), []
    for i in range(1500):
        words = list(source)
        if centre != "short":  # leave out a passage of the source
            at = rng.randrange(20, 180)
            del words[at:at + (55 if centre == "long" else 22)]
        if centre != "long":  # add a passage of its own
            words += [f"own{i}-{j}" for j in range(56 if centre == "short" else 22)]
        texts.append(" ".join(words))
    texts.insert(700, " ".join(source))
    rows = near_duplicates(frame(spark, texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_no_link_is_lost_among_many_texts_just_below_the_bound(spark):
    """Copies of one text with two words replaced: two of them are linked only if both places nearly agree."""
    rng, texts, sets = random.Random(11), [], []
    for i in range(1200):
        words = [f"w{j}" for j in range(100)]
        for at in rng.sample(range(100), 2):
            words[at] = f"own{i}-{at}"
        texts.append(" ".join(words))
        sets.append({tuple(words[j:j + 5]) for j in range(96)})
    least = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if 100 * len(a & sets[j]) >= 75 * len(a | sets[j])]
    while True:
        before = list(least)
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
        if before == least:
            break
    rows = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == least


def test_pairs_at_the_bound_are_linked(spark):
    """4,000 pairs of texts that share 12 of 16 shingles, so exactly 75 per cent."""
    texts = []
    for i in range(4000):
        words = [f"w{i}-{j}" for j in range(20)]
        texts += [" ".join(words[:18]), " ".join(words[:16] + words[18:])]
    rows = near_duplicates(frame(spark, texts)).collect()
    assert [r.doc_id for r in rows if r.component_id != r.doc_id // 2 * 2] == []


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(docs).collect())) == sorted([
        "Row(doc_id=None, n_shingles=2, component_id=None, kept=True)", *["Row(doc_id=1, n_shingles=2, component_id=1, kept=True)"] * 2])


def test_repeated_lines(spark):
    long = "the quick brown fox jumps over the lazy dog today"
    docs = frame(spark, [f"{long}\nshort one", f"own words of this text\n{long.upper()}", long.replace("lazy", "sleepy"),
                         long.replace(" lazy", ""), long.replace("quick brown", "slow red"), "short one", None, ""])
    rows = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line, r.edited) for r in repeated_lines(docs).collect()}
    assert rows == {(1, 1): (0, 0, False), (2, 0): (0, 0, True), (3, 0): (0, 0, True)}
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert left == {0: f"{long}\nshort one", 1: "own words of this text", 4: long.replace("quick brown", "slow red"),
                    5: "short one", 6: None, 7: ""}


def test_rows_that_share_an_id_lose_no_lines(spark):
    rows = [(1, "a line that both of the texts hold"), (2, "a line that both of the texts hold\nlast"), (2, "a sentence found nowhere else at all\nend")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_repeated_lines(docs).collect())) == sorted(rows)


def test_lines_without_spaces_and_short_notices_repeat(spark):
    chinese, notice = "本网站的所有内容均受版权保护未经许可不得转载", "All rights reserved"
    docs = frame(spark, [f"{chinese}\n{notice}\n}}\nyes", f"own\n{notice.upper()}  \n{chinese}\n}}\nyes"])
    rows = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line, r.edited) for r in repeated_lines(docs).collect()}
    assert rows == {(1, 1): (0, 1, False), (1, 2): (0, 0, False)}


def test_encoder_equals_the_tokenizer(words):
    texts = [t for t in ODD if t != "x" * 300_000] + [words(50), "A'B 'S, (x) c++ Ünï-côdé. ½ 日本 Σς."]
    ids, rows = TextEncoder(TOKENIZER).encode(pa.array(texts, pa.string()))
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        assert ids[rows[i]:rows[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path, words):
    ids = np.random.default_rng(1).integers(0, 2**32, 70_000, dtype=np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all() and len(from_planes([])) == 0
    texts = [*ODD, *(words(200) for _ in range(40))]
    write_token_files(frame(spark, texts).repartition(5), f"{tmp_path}/files", TOKENIZER, 2)
    rows, plain, before = read_token_digests(spark, f"{tmp_path}/files").orderBy("doc_id").collect(), Tokenizer.from_file(TOKENIZER), 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        own = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(own), crc32(own.tobytes()))
        before += len(own)


def test_best_fit_takes_the_tightest_bin():
    sizes = np.random.default_rng(2).integers(1, 101, 500)
    bins, offsets = best_fit(sizes, 100)
    room = []
    expected = {}
    for i in np.argsort(-sizes, kind="stable"):
        fits = [r for r in room if r >= sizes[i]]
        expected[i] = min(fits, default=100)
        if fits:
            room.remove(expected[i])
        room.append(expected[i] - sizes[i])
    assert all(offsets[i] == 100 - r for i, r in expected.items())
    assert bins.max() + 1 == len(room)


def test_packed_documents_fill_sequences_without_gaps(spark, words):
    rows = pack_documents(frame(spark, [*ODD, words(3000), *(words(90) for _ in range(60))]), TOKENIZER, 1, 256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(x[1] for x in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 256
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 256 + 1
    assert {r.doc_id for r in rows} == set(range(len(ODD) + 61))


def test_shards_are_contiguous_and_even(spark, words):
    texts = [None, "", "é", *(words(random.Random(i).randrange(1, 80)) for i in range(400))]
    rows = balanced_shards(frame(spark, texts).repartition(7), 6).orderBy("doc_id").collect()
    sizes = [len((t or "").encode()) + 8 for t in texts]
    assert [(r.size, r.text_crc32) for r in rows] == [(s, crc32((t or "").encode())) for s, t in zip(sizes, texts, strict=True)]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(6):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 6) <= max(sizes)
    assert balanced_shards(frame(spark, []), 6).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "A train leaves the old station at 14 and travels 14 km before it meets Peter near the river bank"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    other = question.replace("14", "95").replace("Peter", "Anna")
    uneven = question.replace("14", "95", 1)
    docs = frame(spark, [f"Some words. {question}. More words.", other, uneven, "Nothing of the kind is in this text at all.", None, ""])
    rows = {r.doc_id: r.reparameterised for r in contaminated(docs, benchmark).collect()}
    assert rows == {0: False, 1: True, 2: False}
    assert {r.doc_id for r in without_benchmark(docs, benchmark).collect()} == {3, 4, 5}


def test_values_that_fit_no_pattern_are_a_chance_likeness(spark):
    """One value of the question stands against a different one at nearly every place."""
    question = "put 5 red balls 5 blue balls 5 green balls 5 black balls 5 white balls 5 brown balls in"
    values = iter("123467")
    likeness = "".join(next(values) if c == "5" else c for c in question)
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = frame(spark, [likeness, question.replace("5", "9"), question.replace("5", "9").replace("9 green", "7 green")])
    assert {r.doc_id for r in contaminated(docs, benchmark).collect()} == {1, 2}


def test_questions_without_windows_are_found_word_for_word(spark):
    asked = ["What is 7 + 8?", "Compute 12 * 7 + 5 - 3", "Compute 1 + 2 + 3 + 4 + 5 + 6", "中国的首都是哪里"]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = frame(spark, [*(f"First: {q} Then more." for q in asked[:3]), f"请问{asked[3]}？", "What is 7 - 8?", "What is 7 + 8.5?",
                         "Compute 1 + 2 + 3 + 4 + 5 + 7", "What is", None, ""])
    rows = [(r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in contaminated(docs, benchmark).collect()]
    assert sorted(rows) == [(i, i, 1.0, False) for i in range(4)]


def test_url_rules_and_cascade(spark):
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow")]
    urls = {"http://a.example.com/en/1?x": "block", "https://WWW.example.com/en/": "allow", "http://example.com": "allow",
            "http://badexample.com/en/1": "allow", "http://x.org/en/": "allow", "no url": "allow", None: "allow"}
    rows = judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, rule string"), rules).collect()
    assert {r.url: r.verdict for r in rows} == urls
    assert {r.url: r.rule for r in rows}["http://badexample.com/en/1"] == "com/"
    keys = spark.range(5000).selectExpr("cast(id as string) as key")
    cascade = BloomCascade(spark, keys.where("key % 7 = 0"), keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(keys["key"]) != (keys["key"].cast("int") % 7 == 0)).count() == 0


def test_languages_on_held_out_rows(spark):
    """The two languages are syllables made up for the test."""
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, make(("ka", "to", "mi") if i % 2 else ("str", "ung", "ei")), "xk" if i % 2 else "xs") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 120"))
    seen = model.predict(docs.where("doc_id >= 120")).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in seen)
    odd = model.predict(frame(spark, [None, "", "12 34 !"])).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in odd] == [("und", 0.0, True)] * 3


def test_junk_and_unlearned_languages_are_rejected(spark):
    """The languages are syllables made up for the test."""
    rng = random.Random(7)
    syllables = {"xk": ("ka", "to", "mi", "ru", "ne"), "xs": ("str", "ung", "ei", "cht", "ab")}
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, make(syllables[lang], rng.choice([1, 3, 10, 40, 300])), lang) for i in range(600) for lang in [rng.choice(["xk", "xs"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 400"))
    assert model.predict(docs.where("doc_id >= 400")).where("rejected or lang != lang_pred").count() <= 4
    letters = ["".join(rng.choices("bcdfghjklpqvwxyz", k=8)) for _ in range(300)]
    junk = [" ".join(letters), b64encode(rng.randbytes(900)).decode(), make(("wyż", "ość", "łów", "prz"), 200)]
    assert [r.rejected for r in model.predict(frame(spark, junk)).collect()] == [True] * 3


def test_personal_spans(spark):
    """The personal data is made up for the test."""
    text = "é mail a.b@c.example.org or +1 (017) 555-7713, card 4111 1111 1111 1111, at 10.0.0.255 not 10.0.0.256"
    rows = {r.doc_id: r.found for r in personal_spans(frame(spark, [text, None, "", "no data", "1" * 50_000])).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[0] if s.exact] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert all(rows[i] == [] for i in (1, 2, 3, 4))


def test_personal_data_in_loose_forms(spark):
    """The personal data and the numbers around it are made up for the test."""
    rng = random.Random(6)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for i in range(400):
        texts.append(f"phone +49 {rng.randrange(150, 180)} {number(7)} or mail user{i}@host{i % 9}.org from host 10.{i % 250}.3.{i % 99}")
        texts.append(f"order {number(16)} of batch {number(4)} {number(4)} {number(4)} {number(4)} weighs {number(9)}")
    wanted = {"call 0151 2345678 today": "0151 2345678", "mail jo.doe [at] host.org now": "jo.doe [at] host.org",
              "from host 2001:db8:0:0:1:0:0:1 again": "2001:db8:0:0:1:0:0:1"}
    rows = {r.doc_id: r.found for r in personal_spans(frame(spark, [*texts, *wanted])).collect()}
    for i, (text, span) in enumerate(wanted.items(), len(texts)):
        assert span in [text[s.start:s.end] for s in rows[i]]
    assert sum(any(not s.exact for s in rows[i]) for i in range(1, 800, 2)) < 40


def test_shards_grow_slower_than_the_table():
    assert [graph_search.shard_count(n) for n in (0, 1, 4096, 10_000, 50_000, 1_000_000)] == [1, 1, 1, 3, 8, 32]


@pytest.mark.parametrize("shard", [4096, 250])
def test_neighbours_reach_most_of_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(graph_search, "LEAST_SHARD", shard)
    monkeypatch.setattr(graph_search, "LARGEST_SHARD", shard)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).collect()
    hits = 0
    for q in range(0, 1500, 100):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 150
