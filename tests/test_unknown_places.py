"""Postcodes without a location: no distance, no passed speed rule, no verdict from them."""

from pyspark.sql import functions as F

from cardwatch.functions.geo import locations
from cardwatch.functions.timeparse import parse_day_first
from cardwatch.operators import rules as RU
from cardwatch.operators.profile import velocity_profile

# Made-up cards, places and times.
GEO = [("10000", 0.0, 0.0), ("10001", 1.0, 0.0)]


def judged(spark):
    places = locations(spark.createDataFrame(GEO, "postcode string, lat double, lon double"))
    rows = [(1, "10001", "10000"), (2, "99999", "10000"), (3, "10001", "99999"), (4, None, "10000")]
    enriched = spark.createDataFrame(rows, "seq long, postcode string, anchor_postcode string").select(
        "*", F.lit("101").alias("card_id"), F.lit(1.0).alias("amount"), F.lit(300).cast("long").alias("card_limit"), F.lit(500).alias("score"),
        parse_day_first(F.lit("09-01-2024 10:00:00")).alias("txn_ts"), parse_day_first(F.lit("02-01-2024 10:00:00")).alias("anchor_ts"))
    return RU.with_rules(RU.with_distance(enriched, places))


def test_unknown_postcode_has_no_distance_and_is_fraud(spark):
    rows = {r.seq: r for r in judged(spark).collect()}
    assert round(rows[1].distance_km, 3) == 111.195 and rows[1].speed_ok
    assert all(rows[i].distance_km is None and not rows[i].speed_ok for i in (2, 3, 4))
    fixed = RU.fixed_profile_verdicts(judged(spark))
    assert {r.seq: r.status for r in fixed.collect()} == {1: "GENUINE", 2: "FRAUD", 3: "FRAUD", 4: "FRAUD"}


def test_unknown_cards_are_reported_as_fraud(spark):
    valid = spark.createDataFrame([(1, "101"), (2, "102"), (3, "103")], "seq long, card_id string").select(
        "*", F.lit("x").alias("transaction_dt"), F.lit(1.0).alias("amount"), F.lit("10000").alias("postcode"))
    lookup = spark.createDataFrame([("101", 300), ("102", None)], "card_id string, score int")
    assert sorted((r.seq, r.status, r.reason) for r in RU.unknown_cards(valid, lookup).collect()) == [
        (2, "FRAUD", "unknown_card"), (3, "FRAUD", "unknown_card")]


def test_velocity_profile_by_hand(spark):
    def at(minute):
        return f"02-01-2024 10:{minute:02d}:00"

    rows = [("a", 1.0, "10000", at(0), "GENUINE"), ("a", 2.0, "10001", at(10), "GENUINE"), ("a", 3.0, "10001", at(11), "FRAUD"),
            ("a", 4.0, "99999", at(14), "odd"), ("a", 5.0, "10000", "never", "GENUINE"), ("b", 1.0, "10000", at(0), "GENUINE")]
    ledger = spark.createDataFrame(rows, "card_id string, amount double, postcode string, transaction_dt string, status string")
    places = locations(spark.createDataFrame(GEO, "postcode string, lat double, lon double"))
    (card,) = velocity_profile(ledger, places).collect()
    assert (card.card_id, card.gaps, card.typical_gap_s, card.moves) == ("a", 2, 420.0, 1)
    assert round(card.typical_s_per_km, 3) == round(card.lowest_s_per_km, 3) == round(600 / 111.19493, 3)
