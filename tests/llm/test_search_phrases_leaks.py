"""Ranked search, phrase mining and benchmark removal against plain Python, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import lexical_search, phrases
from cardwatch.llm.decontamination import contamination, remove_passages
from cardwatch.llm.lexical_search import search
from cardwatch.llm.phrases import mine_phrases
from cardwatch.llm.quotient_filter import Counts, from_filter, merged, to_filters

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = "doc_id long, text string, lang string"


def made_up_texts(count: int, seed: int, longest: int = 60) -> list[tuple]:
    """Random words of uneven frequency with punctuation, case, repeated rows and odd texts."""
    rng = random.Random(seed)
    words = ["the", "of", "Été", "été", "ÉTÉ", "x1", "a_b", "Straße", "σς", "ΣΑΣ"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(count):
        chosen = rng.choices(words, weights, k=rng.randrange(longest))
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  ", "-"]) for w in chosen), rng.choice(["aa", "bb", None])))
    return rows + rows[:3] + [(None, "the of", "aa"), (900, None, "aa"), (901, "", None), (902, " .,\n", "bb"), (903, "THE of " * 200_000, "bb")]


def best_by_hand(documents, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(A_TO_Z)))) for i, t, *_ in documents]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(A_TO_Z)))
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) for t in terms}
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * total // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms & c.keys()), i is None, i or 0, i))
        out += [(item, rank + 1, x[3], -x[0]) for rank, x in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return Counter(out)


@pytest.mark.parametrize("stretch", [7, 4096])
def test_search_equals_scoring_every_document(spark, monkeypatch, stretch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    documents = made_up_texts(300, 1)
    items = [(1, "the w3 w9 w30"), (2, "The of été"), (2, "of"), (3, None), (4, "nowhere"), (None, "w39 w38 x1"), (5, "ÉTÉ straße W7")]
    got = search(spark.createDataFrame(documents, TEXTS).withColumn("score", F.lit(1)), spark.createDataFrame(items, "item_id long, text string"), k=6)
    assert Counter(map(tuple, got.collect())) == best_by_hand(documents, items, 6)
    # The index itself, in stretches of any length.
    monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", stretch)
    rng = np.random.default_rng(2)
    held = rng.random((12, 200)) < np.linspace(0.02, 0.9, 12)[:, None]
    term, document = np.nonzero(held)
    gains = rng.integers(1, 50, len(term))
    index = lexical_search.BlockIndex(term, document, gains, 200)
    for terms in ([0, 5, 11], [10, 11], [0, 1], [3], list(range(12)), [99]):
        sums = np.zeros(200, int)
        np.add.at(sums, document[np.isin(term, terms)], gains[np.isin(term, terms)])
        want = sorted((-s, d) for d, s in enumerate(sums.tolist()) if s)[:8]
        best, scores = index.search(terms, 8)
        assert [(-s, d) for d, s in zip(best.tolist(), scores.tolist())] == want


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b", "aa")], TEXTS)
    assert search(documents.where("false"), items).collect() == search(documents, items.where("false")).collect() == []


def phrases_by_hand(rows, min_count, cover, top):
    found, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            piece = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            found[lang or "und"].update(tuple(piece[i:i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    out = []
    for lang, c in found.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= cover * c[q := p[i:i + n]]}
        cuts = {p: min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p))) for p, a in frequent.items() if p not in covered}
        ranked = sorted(cuts, key=lambda p: (-cuts[p][0], -c[p], " ".join(p).encode()))[:top]
        out += [(lang, i + 1, " ".join(p), c[p], c[p[:cuts[p][1]]], c[p[cuts[p][1]:]], words[lang], cuts[p][0]) for i, p in enumerate(ranked)]
    return sorted(out)


def test_phrases_equal_counting_by_hand(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GRAMS_AT_ONCE", 501)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 2000)
    monkeypatch.setattr(phrases, "PIECE_WORDS", 301)
    monkeypatch.setattr(phrases, "GRAMS_PER_SHARD", 3000)
    rows = made_up_texts(400, 3)
    table = spark.createDataFrame(rows, TEXTS).withColumn("n", F.lit("x")).repartition(3)
    for min_count, top in ((3, 50), (30, 2000)):
        assert sorted(map(tuple, mine_phrases(table, min_count=min_count, top=top).collect())) == phrases_by_hand(rows, min_count, 80, top)
    assert mine_phrases(table.where("false")).collect() == []
    assert mine_phrases(table.where("doc_id = 900")).collect() == []


def test_frequent_words_know_their_chunks_without_a_join(spark):
    entries = spark.createDataFrame([(1, "en", b"a", 1, 2), (2, "en", b"a", 5, 3), (2, "de", b"a", 4, 4), (2, "en", b"b", 6, 4)],
                                    "chunk long, lang string, word binary, code int, n long")
    counted = phrases.count_words(entries, min_count=5)
    found = {(r.lang, bytes(r.word)): (r.n, r.places and sorted(map(tuple, r.places))) for r in counted.collect()}
    assert found == {("en", b"a"): (5, [(1, 1), (2, 5)]), ("de", b"a"): (4, None), ("en", b"b"): (4, None)}
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_a_chunk_of_words_is_never_one_large_row(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PIECE_WORDS", 10)
    table = spark.createDataFrame([(" ".join(f"w{i % 7}" for i in range(95)), "en")], "text string, lang string")
    coded = phrases.code_words(table, "lang", "text").cache()
    assert [r.n for r in coded.where("codes is not null").orderBy("piece").collect()] == [13] * 9 + [6]
    places = coded.where("word is not null").groupBy("word").agg(F.collect_list(F.struct("chunk", "code")).alias("places"))
    words = places.withColumn("id", F.substring(F.col("word").cast("string"), 2, 1).cast("long") + 1)
    numbered = phrases.number_words(coded, words).collect()
    found = sorted(np.frombuffer(pa.decompress(bytes(r.ids), 4 * r.n, "zstd"), np.uint32).tolist() for r in numbered)
    line = [0, *(i % 7 + 1 for i in range(95))]
    assert found == sorted(line[at:at + 13] for at in range(0, 96, 10))


def test_quotient_filters_lose_nothing_and_merge():
    rng = np.random.default_rng(4)
    for length in (2, 3, 4):
        words = rng.integers(1, 2**32 - 1, (50, length)).astype(np.uint64)
        drawn = words[np.minimum(rng.geometric(0.1, 5000), 50) - 1]
        padded = np.pad(drawn, ((0, 0), (0, 4 - length)))
        first, rest = (padded[:, i] << np.uint64(32) | padded[:, i + 1] for i in (0, 2))
        for shards in (1, 4):
            parts = [dict(to_filters(Counts.of(first[k::3], rest[k::3]), length, shards)) for k in range(3)]
            got = Counter()
            for shard in range(shards):
                if held := [from_filter(p[shard], length, shard, shards) for p in parts if shard in p]:
                    counts = merged(held)
                    got.update(dict(zip(map(tuple, counts.words()[:, :length].tolist()), counts.n.tolist())))
            assert got == Counter(map(tuple, drawn.tolist()))


def leaks_by_hand(text, items, size):
    words = TERM.findall((text or "").translate(A_TO_Z))
    hit, found = set(), set()
    for item, passage in items:
        passage = TERM.findall((passage or "").translate(A_TO_Z))
        n = min(size, len(passage))
        for i in range(len(passage) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == passage[i:i + n]:
                    hit.update(range(at + 1, at + n + 1))
                    found |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(found)


def test_benchmark_passages_are_found_and_removed(spark, monkeypatch):
    monkeypatch.setattr("cardwatch.llm.decontamination.WINDOWS_AT_ONCE", 5)
    documents = [r for r in made_up_texts(120, 5) if r[0] != 903]
    items = [(1, "the of the w1"), (2, "THE, été!"), (10, "x1 the of the the"), (3, None), (4, "--"), (None, "w2 the of"), (2, "the été")]
    table = spark.createDataFrame(documents, TEXTS).withColumn("items", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(r["items"])) for r in contamination(table, benchmark, window_words=3).collect())
    want = [(i, *leaks_by_hand(text, items, 3)) for i, text, _ in documents]
    assert got == Counter((i, n, tuple(hit), tuple(found)) for i, n, hit, found in want)
    assert sum(bool(hit) for _, _, hit, _ in want) > 20

    shorter = remove_passages(table, benchmark, window_words=3)
    assert shorter.columns == table.columns

    def kept(row, text):
        words = TERM.findall((text or "").translate(A_TO_Z))
        return [w for at, w in enumerate(words, 1) if at not in row[2]]

    assert Counter((r.doc_id, tuple(TERM.findall((r.text or "").translate(A_TO_Z)))) for r in shorter.collect()) == Counter(
        (row[0], tuple(kept(row, text))) for row, (_, text, _) in zip(want, documents))
    clean = Counter((i, text) for (i, _, hit, _), (_, text, _) in zip(want, documents) if not hit)
    assert Counter((r.doc_id, r.text) for r in remove_passages(table, benchmark, whole_documents=True, window_words=3).collect()) == clean
    assert not clean - Counter((r.doc_id, r.text) for r in shorter.collect())
    assert contamination(table.where("false"), benchmark).collect() == []
    assert not any(r.hit_words for r in contamination(table, benchmark.where("false")).collect())
