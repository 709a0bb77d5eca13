import json
import random
import time

from pyspark.sql import functions as F

from cardwatch.functions.decode import classify_messages, valid_messages
from cardwatch.functions.timeparse import parse_day_first
from cardwatch.operators import rules as RU
from cardwatch.operators import scoring as S
from cardwatch.plans.replay import replay_slices

from plain_scoring import score_sequentially

GEO = [("10000", 0.0, 0.0), ("10001", 1.0, 0.0), ("10002", 10.0, 0.0)]

# Made-up card activity: card 101, limit 300, score 500, anchored at A at 09:00.
SEQUENCE = [
    (1, "10:00:00", 250, "10001", "GENUINE"),
    (2, "10:00:03", 10, "10001", "FRAUD"),
    (3, "10:00:04", 10, "10001", "GENUINE"),
    (4, "10:10:04", 10, "10002", "FRAUD"),
    (5, "10:20:04", 10, "10002", "FRAUD"),
    (6, "11:00:00", 300, "10001", "FRAUD"),
    (7, "11:00:10", 299.99, "10001", "GENUINE"),
    (8, "10:30:00", 10, "10001", "FRAUD"),
    (9, "12:30:00", 10, "10001", "GENUINE"),
    (10, "10:00:00", 250, "10001", "FRAUD"),
]


def value(card, amount, postcode, when):
    return json.dumps({"card_id": card, "member_id": "1", "amount": amount, "postcode": postcode, "pos_id": 7,
                       "transaction_dt": when})


def lookup_df(spark, cards):
    rows = [(c, v["limit"], v["score"], v["postcode"], v["dt"]) for c, v in cards.items()]
    df = spark.createDataFrame(rows, "card_id string, card_limit long, score int, anchor_postcode string, anchor_dt string")
    return df.withColumn("anchor_ts", parse_day_first("anchor_dt"))


def run(spark, scratch, messages, cards, geo_rows, bounds=((None, None),), chunk_rows=1_000_000):
    msgs = spark.createDataFrame(messages, "seq long, value string")
    places = spark.createDataFrame(geo_rows, "postcode string, lat double, lon double")
    rows = S.scoring_rows(valid_messages(classify_messages(msgs)), lookup_df(spark, cards), places)
    result = replay_slices(rows, places, f"{scratch}/r{random.random()}", list(bounds), chunk_rows=chunk_rows)
    return {r.seq: r for r in result.scored.collect()}, {r.card_id: r for r in result.anchors.collect()}


def fixture_case():
    cards = {"101": dict(limit=300, score=500, postcode="10000", dt="02-01-2024 09:00:00")}
    messages = [(s, value(101, a, p, f"02-01-2024 {t}")) for s, t, a, p, _ in SEQUENCE]
    return cards, messages


def test_moving_anchor_sequence(spark, scratch):
    cards, messages = fixture_case()
    scored, anchors = run(spark, scratch, messages, cards, GEO)
    assert [scored[s].status for s, *_ in SEQUENCE] == [want for *_, want in SEQUENCE]
    assert scored[2].elapsed_s == 3 and scored[2].permitted_km == 0 and scored[2].distance_km == 0.0
    assert scored[8].elapsed_s == -1810 and scored[8].permitted_km == -452 and scored[8].is_late
    assert scored[10].permitted_km == -2250
    assert abs(scored[1].distance_km - 111.195) < 0.001
    assert anchors["101"].anchor_postcode == "10001" and anchors["101"].anchor_dt == "02-01-2024 12:30:00"


def test_every_slicing_gives_the_same_verdicts(spark, scratch):
    cards, messages = fixture_case()
    full, _ = run(spark, scratch, messages, cards, GEO)
    for bounds in ([(None, 4), (4, None)], [(None, 2), (2, 3), (3, 8), (8, None)], [(None, 10), (10, None)]):
        sliced, _ = run(spark, scratch, messages, cards, GEO, bounds)
        assert {s: r.status for s, r in sliced.items()} == {s: r.status for s, r in full.items()}


def test_unknown_postcode_and_score_edge(spark, scratch):
    cards = {"7": dict(limit=1000, score=200, postcode="10000", dt="02-01-2024 09:00:00"),
             "8": dict(limit=1000, score=201, postcode="10000", dt="02-01-2024 09:00:00")}
    messages = [(1, value(7, 5, "10001", "03-01-2024 09:00:00")), (2, value(8, 5, "10001", "03-01-2024 09:00:00")),
                (3, value(8, 5, "99999", "04-01-2024 09:00:00")), (4, value(8, 5, "10001", "05-01-2024 09:00:00"))]
    scored, anchors = run(spark, scratch, messages, cards, GEO)
    assert scored[1].status == "FRAUD" and not scored[1].score_ok
    assert scored[2].status == "GENUINE"
    assert scored[3].status == "FRAUD" and scored[3].reason == "unknown_postcode" and scored[3].distance_km is None
    assert scored[4].status == "GENUINE" and scored[4].elapsed_s == 2 * 86400


def test_random_log_matches_plain_loop(spark, scratch):
    rng = random.Random(7)
    geo = [(f"{10000 + k}", -60 + rng.random() * 120, -180 + rng.random() * 360) for k in range(30)]
    cards = {str(c): dict(limit=rng.choice([None, 50, 200, 400]), score=rng.choice([150, 200, 201, 700]),
                          postcode=rng.choice([g[0] for g in geo] + ["00000", None]),
                          dt=rng.choice(["01-01-2024 00:00:00", "31-12-2023 23:00:00", "bad"])) for c in range(6)}
    messages, clock = [], 1704067200
    for seq in range(1, 400):
        clock += rng.choice([0, 3, 60, 3600, 20000, 90000])
        when = clock - rng.choice([0, 0, 0, 7200])
        text = time.strftime("%d-%m-%Y %H:%M:%S", time.gmtime(when))
        card = rng.choice(list(cards) + ["4242"]) if rng.random() > 0.3 else "0"
        messages.append((seq, value(int(card), round(rng.random() * 500, 2), rng.choice([g[0] for g in geo] + ["1234"]), text)))
        if rng.random() < 0.05:
            messages.append((seq + 1000, messages[-1][1]))
    want = score_sequentially(messages, {c: dict(v) for c, v in cards.items()}, {g[0]: (g[1], g[2]) for g in geo})
    for bounds, chunk_rows in (([(None, 100), (100, 250), (250, None)], 1_000_000), ([(None, None)], 10)):
        got, _ = run(spark, scratch, messages, cards, geo, bounds, chunk_rows)
        assert set(got) == set(want)
        for seq, (status, speed_ok, e, p, d) in want.items():
            r = got[seq]
            assert (r.status, r.speed_ok, r.elapsed_s, r.permitted_km) == (status, speed_ok, e, p), seq
            assert (r.distance_km is None) == (d is None)


def test_fixed_profile_rules_do_not_move_anchor(spark):
    cards, messages = fixture_case()
    msgs = spark.createDataFrame(messages, "seq long, value string")
    places = spark.createDataFrame(GEO, "postcode string, lat double, lon double")
    enriched = RU.enrich_incoming(valid_messages(classify_messages(msgs)), lookup_df(spark, cards))
    fixed = {r.seq: r for r in RU.fixed_profile_verdicts(RU.with_rules(RU.with_distance(enriched, places))).collect()}
    assert fixed[5].status == "GENUINE" and fixed[2].status == "GENUINE"
    assert fixed[6].limit_ok is False and fixed[10].status == fixed[1].status


def test_cards_without_a_score_are_unknown(spark):
    cards = {"101": dict(limit=300, score=500, postcode="10000", dt="02-01-2024 09:00:00"),
             "102": dict(limit=300, score=None, postcode="10000", dt="02-01-2024 09:00:00")}
    messages = [(n, value(card, 5, "10001", "03-01-2024 09:00:00")) for n, card in enumerate((101, 102, 999, 102))]
    valid = valid_messages(classify_messages(spark.createDataFrame(messages, "seq long, value string")))
    unknown = RU.unknown_cards(valid, lookup_df(spark, cards)).collect()
    assert sorted((r.seq, r.card_id, r.status, r.reason) for r in unknown) == [
        (1, "102", "FRAUD", "unknown_card"), (2, "999", "FRAUD", "unknown_card"), (3, "102", "FRAUD", "unknown_card")]


def test_rows_joined_by_card_are_folded_without_another_shuffle(spark):
    cards, messages = fixture_case()
    places = F.broadcast(spark.createDataFrame(GEO, "postcode string, lat double, lon double"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        valid = valid_messages(classify_messages(spark.createDataFrame(messages, "seq long, value string")))
        scored = S.score_in_order(S.fold_input(S.scoring_rows(valid, lookup_df(spark, cards), places), places))
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
        assert {r.seq: r.status for r in scored.collect()} == {s: want for s, *_, want in SEQUENCE}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
