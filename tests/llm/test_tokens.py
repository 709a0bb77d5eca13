"""BPE, packing and language-model scores against the tokenizer library and plain loops; texts are made up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.attention import EDGE, PAD, Attention
from cardwatch.llm.bpe import ByteBpe, decode_ids, encode_texts
from cardwatch.llm.common import tokenizer_file
from cardwatch.llm.lm_scoring import CLASSES, CONTEXTS, SubwordClasses, count_pairs, score_texts, train_on_all
from cardwatch.llm.packing import pack_documents, plan_sequences
from cardwatch.llm.subwords import WordIds

ODD = [None, "", " ", "  a\n\n b ", "it's ''s", "x<|endoftext|> y", "日本語 テスト 😀", "-" * 3000, "ab" * 2000, "a\x1cb\x85c", "é ÀÉß, ΣΑΣ.", "words here " * 8000]


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def random_texts(letters, n):
    rng = random.Random(7)
    return ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(n)]


def test_bytes_encode_as_the_library_does_and_decode_back(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + random_texts("abcdeéñ '\n\t.,-_01ÂÃ", 300)
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    for r in decode_ids(rows, path).collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert ids(r.ids) == want
        assert r.decoded == (texts[r.doc_id] or "") == library.decode(want, skip_special_tokens=False)


def test_long_words_leave_early():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = ByteBpe(file.read())
    assert "".join(encoder.decode(iter([b"".join(encoder.encode("aé" * 5000))]))) == "aé" * 5000
    assert "".join(encoder.decode(iter([np.array([encoder.ids[b"\xc3"]], "<u4").tobytes()]))) == "�"


def test_words_have_the_ids_of_the_whole_text():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = WordIds(file.read())
    library = Tokenizer.from_file(path)
    for text in filter(None, ODD + random_texts("abcDEÀÉßÿ÷ \n'.,;<|>!0́", 300)):
        assert ids(words.of_text(text.encode())) == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_are_whole_and_gapless(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(8)
    texts = ODD + ["word " * rng.randint(0, 90) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    rows = pack_documents(table, path, capacity=64).collect()
    want = {}
    for doc, text in enumerate(texts):
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(whole), 64)):
            part = np.array(whole[start:start + 64], "<u4")
            want[doc, piece] = start, len(part), zlib.crc32(part.tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    used = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
    assert len(used) <= 1.02 * math.ceil(sum(r.length for r in rows) / 64) + 1
    assert pack_documents(table.where("false"), path).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plans_use_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choices(range(1, 31), k=rng.randint(1, 200)))
    used = Counter()
    for pattern in plan_sequences(counts, 30):
        assert sum(pattern.lengths) <= 30 and pattern.times > 0
        for length in pattern.lengths:
            used[length] += pattern.times
    assert used == counts


def test_exact_complements_are_found():
    assert [p.lengths for p in plan_sequences({50: 2, 20: 2, 17: 2, 13: 2}, 100)] == [(50, 50), (20, 20, 17, 17, 13, 13)]
    assert [(p.lengths, p.times) for p in plan_sequences({70: 10**9, 15: 2 * 10**9}, 100)] == [((70, 15, 15), 10**9)]


def test_attention_gradients_and_windows():
    model = Attention(7, context=6, stride=3, width=4, seed=1)
    rng = np.random.default_rng(2)
    for k, w in model.weights.items():
        model.weights[k] = rng.normal(0, 0.5, w.shape)
    texts = [b"", b"\x02\x03\x04", bytes(rng.integers(2, 7, 20).tolist())]
    x, target, counts = model.windows(texts)
    assert counts.sum() == len(x) and (target != PAD).sum() == sum(len(t) + 1 for t in texts)
    loss, grads = model.loss_and_gradients(x, target)
    assert np.isclose(-model.score(texts).sum() / (target != PAD).sum(), loss, rtol=1e-4)
    for k, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        ends = []
        for step in (1e-4, -2e-4):
            model.weights[k][at] += step
            ends.append(model.loss_and_gradients(x, target)[0])
        model.weights[k][at] += 1e-4
        assert np.isclose((ends[0] - ends[1]) / 2e-4, g[at], rtol=2e-2, atol=1e-5)


def test_scores_match_plain_counts_and_prefer_what_was_learned(spark):
    rng = random.Random(9)
    texts = ODD + [" ".join(["The cat", rng.choice(["sat", "ran"]), "on the mat ."] * 9) for _ in range(60)] + ["mat cat the on the . sat " * 9]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(table, tokenizer_file("word_bpe_49k.json"), F.col("doc_id") % 5 > 0, common_words=5).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    ordered, shuffled = rows[len(ODD) + 3], rows[len(texts) - 1]
    assert ordered.score / ordered.n_tokens > shuffled.score / shuffled.n_tokens


def test_frequent_subwords_have_classes_of_their_own_and_others_go_by_what_comes_before():
    n = np.maximum(10_000 - np.arange(5000.0), 0)
    before = np.zeros((300, CONTEXTS))
    before[np.arange(300), np.arange(300) % 3] = 1000
    classes = SubwordClasses.from_counts(n, before)
    sizes = Counter(classes.of_id.tolist())
    assert [sizes[c] for c in classes.of_id[:100].tolist()] == [1] * 100
    groups = [set(classes.of_id[100 + k:300:3].tolist()) for k in range(3)]
    assert not groups[0] & groups[1] and not groups[1] & groups[2] and not groups[0] & groups[2]
    assert np.allclose(np.bincount(classes.of_id, 10**classes.share)[EDGE + 1:].clip(0, 1), np.bincount(classes.of_id)[EDGE + 1:] > 0)


def test_class_pairs_and_weights_come_from_all_texts(spark):
    rng = random.Random(10)
    texts = [b"", *(bytes(rng.choices(range(2, 9), k=rng.randint(0, 40))) for _ in range(300))]
    coded = spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(texts)], "row long, classes binary").repartition(5)
    want = np.zeros((CLASSES, CLASSES))
    for text in texts:
        line = [EDGE, *text, EDGE]
        for pair in zip(line, line[1:]):
            want[pair] += 1
    assert (count_pairs(coded) == want).all()
    # Classes 20 and 21 take turns in texts that the start of the model never saw.
    model = Attention(CLASSES)
    model.start_from(want)
    unseen = b"\x14\x15" * 50
    before = model.score([unseen])[0]
    train_on_all(model, coded.union(spark.createDataFrame([(1000 + i, bytearray(unseen)) for i in range(2000)], coded.schema)))
    assert model.score([unseen])[0] > before + 1


def test_every_training_text_counts_for_the_context_score(spark):
    common = ["the cat sat on the mat ."] * 3000
    rare = ["mat the on sat cat the . " * 6] * 40
    tables = [spark.createDataFrame(list(enumerate(common + rare)), "doc_id long, text string").withColumn("learn", F.lit(True) if all_of_it else F.col("doc_id") < 3000)
              for all_of_it in (True, False)]
    with_rare, without = (t.transform(score_texts, tokenizer_file("word_bpe_49k.json"), F.col("learn"), sample_texts=1).where("doc_id = 3000").first().score for t in tables)
    assert with_rare > without + 5
