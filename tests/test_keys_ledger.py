import zlib

from pyspark.sql import functions as F

from cardwatch.functions.keys import content_crc_key, double_text, random_key, sum_crc_key
from cardwatch.functions.timeparse import parse_day_first
from cardwatch.operators import ledger as L
from cardwatch.operators import reports as R

HIST = "card_id string, member_id string, amount double, postcode string, pos_id long, transaction_dt string, status string"


def test_sum_key_merges_different_transactions(spark):
    df = spark.createDataFrame([("101", 250.0), ("102", 249.0), ("x", 1.0), ("103", None)], "card_id string, amount double")
    got = [r.k for r in df.select(sum_crc_key(F.col("card_id"), F.col("amount")).alias("k")).collect()]
    assert got[0] == got[1] == 4011953151 == zlib.crc32(b"351.0")
    assert got[2] is None and got[3] is None


def test_double_text_layout(spark):
    df = spark.createDataFrame([(351.0,), (1e7,), (0.001,), (9.99e-4,), (4100000000936101.0,), (12.5,)], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == ["351.0", "1.0E7", "0.001", "9.99E-4", "4.100000000936101E15", "12.5"]


def test_content_key_example(spark):
    df = spark.createDataFrame([("101", 250.0, "02-01-2024 10:00:00")], "card_id string, amount double, dt string")
    k = df.select(content_crc_key(F.col("card_id"), F.col("amount"), parse_day_first("dt"))).first()[0]
    assert k == 1636897194 == zlib.crc32(b"101250.01704189600000")


def test_random_key_shape(spark):
    keys = [r.k for r in spark.range(200).select(random_key().alias("k")).collect()]
    assert len(set(keys)) == 200 and all(len(k) == 32 and all(c in "0123456789abcdef" for c in k) for k in keys)


def test_backfill_collapses_and_keeps_greatest(spark):
    rows = [("c", "m1", 10.0, "1", 5, "t", "FRAUD"), ("c", "m2", 10.0, "1", 5, "t", "GENUINE"),
            ("c", None, 10.0, "9", 9, "t", "GENUINE"), ("c", "m1", None, "1", 1, None, None),
            ("c", "m1", None, "2", 1, None, None), ("d", "m", 1.0, "1", 1, "t", "fraud")]
    led = {(r.card_id, r.amount, r.transaction_dt): r for r in L.ledger_backfill(spark.createDataFrame(rows, HIST)).collect()}
    assert len(led) == 3
    assert led[("c", 10.0, "t")].member_id == "m2" and led[("c", 10.0, "t")].status == "GENUINE"
    assert led[("c", None, None)].postcode == "2"
    assert len({r.unique_id for r in led.values()}) == 3
    again = {r.unique_id for r in L.ledger_backfill(spark.createDataFrame(rows, HIST)).collect()}
    assert again == {r.unique_id for r in led.values()}


def test_upsert_first_write_wins_and_compaction_agrees(spark):
    backfill = L.ledger_backfill(spark.createDataFrame([("c", "m", 10.0, "1", 5, "t1", "GENUINE")], HIST))
    scored = spark.createDataFrame(
        [(1, "c", "m", 10.0, "1", "7", "t1", "FRAUD"), (2, "c", "m", 20.0, "1", "7", "t2", "GENUINE"),
         (3, "c", "m", 20.0, "1", "x", "t2", "FRAUD")],
        "seq long, card_id string, member_id string, amount double, postcode string, pos_id string, transaction_dt string, status string")
    up = {(r.card_id, r.amount, r.transaction_dt): r for r in L.upsert_ledger(backfill, scored).collect()}
    assert up[("c", 10.0, "t1")].status == "GENUINE" and up[("c", 10.0, "t1")].source == "history"
    assert up[("c", 20.0, "t2")].seq == 2 and up[("c", 20.0, "t2")].pos_id == 7
    log = L.history_ledger_rows(backfill).withColumn("run", F.lit(0))
    for run in (1, 2):
        log = log.unionByName(L.scored_ledger_rows(scored).withColumn("run", F.lit(run)))
    compacted = {(r.card_id, r.amount, r.transaction_dt): r for r in L.compact_ledger(log).collect()}
    assert {k: tuple(v) for k, v in compacted.items()} == {k: tuple(v) for k, v in up.items()}


def test_collision_reports(spark):
    hist = spark.createDataFrame([("101", "m", 250.0, "1", 1, "t", "GENUINE"), ("102", "m", 249.0, "1", 1, "t", "GENUINE"),
                                  ("102", "m", 249.0, "1", 1, "t", "GENUINE"), ("7", "m", 1.0, "1", 1, "t", "GENUINE")], HIST)
    got = [tuple(r) for r in R.sum_key_collisions(hist).collect()]
    assert got == [(4011953151, 2, 3)]


def test_member_exposure_across_cards(spark):
    scored = spark.createDataFrame(
        [(1, "c1", 10.0, "GENUINE"), (2, "c1", 5.0, "FRAUD"), (3, "c2", 7.5, "GENUINE"), (4, "c3", 1.0, "FRAUD")],
        "seq long, card_id string, amount double, status string")
    members = spark.createDataFrame(
        [("c1", "m1"), ("c2", "m1"), ("c2", "m1"), ("c3", "m2"), ("c3", "m3"), ("c4", "m4")],
        "card_id string, member_id string")
    got = {r.member_id: r for r in R.member_exposure(scored, members).collect()}
    assert (got["m1"].cards, got["m1"].scored, got["m1"].genuine, got["m1"].fraud) == (2, 3, 2, 1)
    assert got["m1"].genuine_amount == 17.5 and got["m1"].last_genuine_seq == 3
    assert got["m2"].fraud == 1 and got["m3"].fraud == 1
    assert (got["m4"].cards, got["m4"].scored, got["m4"].last_genuine_seq) == (1, 0, None)
