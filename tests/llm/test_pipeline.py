"""The stages of the corpus pipeline on documents with null and repeated ids; all texts are made up."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Read more about our terms of use here"


def stage_rows(spark, scratch, stage, rows):
    spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], COLUMNS).repartition(3).write.parquet(f"{scratch}/docs")
    return sorted(((r.doc_id, r.text) for r in stage(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()), key=str)


def text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))


def test_null_ids_pass_the_language_stage(spark, scratch):
    rows = [(i if i else None, text(i), "a") for i in range(20)]
    assert len(stage_rows(spark, scratch, corpus_pipeline.identified, rows)) == 20


def test_one_of_each_group_of_copies_stays(spark, scratch):
    rows = [(7, text(1), "a"), (7, text(1), "b"), (7, text(2), "a"), (None, text(3), "a"), (None, text(3), "a"), (None, text(1), "a"), (9, text(2), "a")]
    assert stage_rows(spark, scratch, corpus_pipeline.distinct, rows) == sorted([(7, text(1)), (7, text(2)), (None, text(3))], key=str)


def test_rows_of_one_id_lose_their_own_boilerplate_only(spark, scratch):
    rows = [(i, f"{FOOTER}\n{text(i)}", f"site{i}") for i in range(6)]
    rows += [(8, f"{text(10)}\n{FOOTER}", "x"), (8, f"{text(11)}\n{text(12)}", "y"), (None, f"{FOOTER}\n{text(13)}", "z")]
    want = [(0, rows[0][1]), *((i, text(i)) for i in range(1, 6)), (8, text(10)), (8, rows[7][1]), (None, text(13))]
    assert stage_rows(spark, scratch, corpus_pipeline.without_boilerplate, rows) == sorted(want, key=str)
