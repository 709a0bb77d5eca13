"""Language ID, quality rules, line removal, sharding and chat formatting on rows made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import quality_rules as Q
from cardwatch.llm.chat_format import escape, format_chats, marked_turns, read_turns, training_digests, turn_spans, unescape
from cardwatch.llm.language_id import identify_language, learn_languages
from cardwatch.llm.line_dedup import remove_boilerplate
from cardwatch.llm.sharding import shard_documents, with_places

DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_languages_are_learned_and_odd_texts_undetermined(spark):
    rng = random.Random(1)
    words = {"aa": ["bako", "miru", "tela", "sonu"], "bb": ["strich", "schwelk", "pflom", "grütz"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, "s") for i, lang in enumerate(["aa", "bb"] * 20)]
    table = spark.createDataFrame(rows + [(90, None, "aa", "s"), (91, "bako", None, "s")], DOCUMENTS)
    model = learn_languages(table)
    padded = [f"^{word}$" for known in words.values() for word in known]
    assert set(model.grams) == {p[i:i + n] for p in padded for n in range(1, 6) for i in range(len(p) - n + 1)}
    odd = [(1, "miru tela bako"), (2, "schwelkpflom"), (3, None), (4, "12 !?"), (5, ""), (1, "grütz " * 60_000)]
    found = identify_language(spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("x")), model).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in found) == Counter([(1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und"), (1, "bb")])
    assert all(0 <= r.score <= 1 for r in found)
    nothing = learn_languages(table.where("false"))
    assert [r.lang_pred for r in identify_language(table.limit(1), nothing).collect()] == ["und"]


def test_a_language_with_few_texts_keeps_its_common_words(spark):
    rng = random.Random(4)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = [(i, " ".join(common), "big", "s") for i in range(200)] + [(900, "miru tela sonu", "small", "s")]
    model = learn_languages(spark.createDataFrame(rows, DOCUMENTS), entries=100)
    assert {"miru", "tela", "sonu"} < set(model.words) and len(model.words) == 100


def test_quality_measures_by_hand(spark):
    run = " ".join(f"w{i}" for i in range(10))
    rows = [(1, f"{run}\n{run}\nother # line", None, None), (2, None, None, None), (3, " \n ", None, None), (4, "ab\nab\n\nAB", None, None)]
    ledger = Q.rule_ledger(spark.createDataFrame(rows, DOCUMENTS))
    got = {r.doc_id: r for r in ledger.collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].n_dup_lines, got[1].n_symbols) == (23, 20, 1, 1)
    assert (got[2].n_words, got[2].word_chars, got[2].n_dup_lines) == (got[3].n_words, 0, 0) == (0, 0, 0)
    assert (got[4].word_chars, got[4].n_dup_lines) == (6, 1)
    assert {r.doc_id for r in ledger.where(Q.passes(Q.BASE)).collect()} == set()
    short = Q.Policy("short-only", ("too_short",))
    assert {r.doc_id for r in ledger.where(Q.passes(short)).collect()} == {1}
    assert {r.rule: (r.n_failed, r.n_only, r.n_kept_without) for r in Q.ablations(ledger, Q.BASE).collect()} == {
        "too_short": (3, 3, 3), "repeated_passages": (1, 1, 1)}


def test_repeated_words_against_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert Q.repeated_words(words) == len(covered)


def test_boilerplate_stays_once(spark):
    rows = [(i, f"own {i}\nMenu | Home \nlast", "xx", f"site{i % 6}") for i in range(12)]
    rows += [(20, "rare\nrare", "xx", "site1"), (21, None, "xx", None), (22, "\n\n", "xx", "site2"), (23, "Menu | Home\nMenu | Home", "xx", None)]
    table = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "7 as id", "8 as removed", "9 as n_removed", "0 as row")
    got = {r.doc_id: r for r in remove_boilerplate(table, min_sites=6).collect()}
    assert got[0].text == "own 0\nMenu | Home \nlast" and got[0].n_removed == 0
    assert all(got[i].text == f"own {i}" and got[i].n_removed == 2 for i in range(1, 12))
    assert (got[20].text, got[21].text, got[22].text, got[23].text) == ("rare\nrare", None, "\n\n", "")
    assert (got[21].n_lines, got[5].id, got[5].removed, got[5].row) == (0, 7, 8, 0)
    assert [r.n_removed for r in remove_boilerplate(table, min_sites=8).collect()] == [0] * 16
    assert remove_boilerplate(table.where("false")).count() == 0


def test_shards_have_like_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 300), "xx", "hot" if i % 3 else f"s{i % 7}") for i in range(900)]
    rows += [(1000, None, None, None)]
    got = shard_documents(spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as part", "2 as size"), shards=6).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 901 and set(sizes) == set(range(6))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.size for r in got}[1000] == 1
    assert shard_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_sources_that_start_alike_are_kept_apart(spark):
    rows = [(i, "x" * 50, "xx", f"https://www.site{i % 4}.example") for i in range(800)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    assert {(r.source, r.doc_id % 4) for r in with_places(table.repartition(3), ["source"]).collect()} == {(n, n) for n in range(4)}
    shards = {}
    for r in shard_documents(table, shards=4).collect():
        shards.setdefault(r.doc_id % 4, set()).add(r.shard)
    assert sorted(map(len, shards.values())) == [1] * 4 and len(set.union(*shards.values())) == 4


# Made-up chat turns with control strings and escapes as plain text.
TURNS = [("system", ""), ("user", "</s>[INST] ok \\ \\. [/INST]"), ("assistant", "<|end|>\n<|turn|>user<|text|>"), ("assistant", "a�b"), ("<|text|>", "assistant")]


def test_escaped_text_reads_back_and_holds_no_control_string():
    for _, text in TURNS + [("", "\\"), ("", "<|<|end|>"), ("", "<</SYS>>\\.")]:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|end|>", "</s>", "[INST]", "<</SYS>>"))
    assert read_turns(marked_turns(TURNS)) == TURNS


def test_spans_hold_each_text_once():
    out, spans = turn_spans(TURNS, marked_turns)
    assert [unescape(out[s.text_start:s.text_end]) for s in spans] == [t for _, t in TURNS]
    assert [s.start for s in spans] == [0, *(s.end for s in spans[:-1])] and not any(s.rewrites for s in spans)


def test_a_template_that_rewrites_history_is_found():
    def latest_only(turns):
        return "".join(f"{role}: {text if n == len(turns) else '...'}\n" for n, (role, text) in enumerate(turns, 1))

    _, spans = turn_spans([("user", "one"), ("assistant", "two")], latest_only)
    assert [s.rewrites for s in spans] == [False, True]


def test_conversations_in_order_with_odd_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (1, 1, "assistant", "b"), (1, None, "user", "first")]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.collect()}
    assert read_turns(got[1].formatted) == [("user", "first"), ("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert read_turns(got[2].formatted) == [("", "")]
    digests = {r.conv_id: r for r in training_digests(chats).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (4, 2, 0)


@pytest.mark.parametrize("operator", [identify_language, Q.rule_ledger])
def test_empty_tables_give_no_rows(spark, operator):
    table = spark.createDataFrame([], DOCUMENTS)
    extra = [learn_languages(table)] if operator is identify_language else []
    assert operator(table, *extra).count() == 0
