"""Enrichment of valid messages with the card profile, and the three rules.

A transaction is GENUINE when all of these hold, FRAUD otherwise:

- limit: amount < card_limit, strictly;
- score: the card's profile score > min_score, strictly (never looked up by
  the message's own member_id);
- speed: great-circle distance from the anchor < permitted km, strictly,
  where permitted km = elapsed seconds since the anchor / seconds_per_km,
  truncated toward zero. A gap under seconds_per_km fails even in place.

A null anywhere makes a rule fail. Here the anchor is the stored profile's
and never moves; :mod:`cardwatch.operators.scoring` moves it.

The message-to-profile join is on card_id. The profile side has one row per
card; the message side can be skewed towards one card, which adaptive
execution splits (skew join) or avoids (broadcast of a small profile).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, FRAUD, GENUINE, Rules
from cardwatch.functions.geo import attach_location, haversine_km
from cardwatch.functions.timeparse import epoch_seconds


def known_cards(lookup: DataFrame) -> DataFrame:
    """Cards that can be scored: some profile row with a non-null score."""
    return lookup.where(F.col("score").isNotNull())


def enrich_incoming(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid messages of known cards with the card's limit, score and anchor."""
    return valid.join(known_cards(lookup), on="card_id", how="inner")


def unknown_cards(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid messages of cards without a usable profile, labelled FRAUD / unknown_card."""
    unknown = valid.join(known_cards(lookup).select("card_id"), on="card_id", how="left_anti")
    return unknown.select(
        "seq",
        "card_id",
        "transaction_dt",
        "amount",
        "postcode",
        F.lit(FRAUD).alias("status"),
        F.lit("unknown_card").alias("reason"),
    )


def with_distance(enriched: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add distance_km between the message's postcode and the anchor's (null when either is unknown)."""
    located = attach_location(enriched, places, "postcode", "lat", "lon")
    located = attach_location(located, places, "anchor_postcode", "anchor_lat", "anchor_lon")
    dist = haversine_km(F.col("anchor_lat"), F.col("anchor_lon"), F.col("lat"), F.col("lon"), rules.earth_radius_km)
    return located.withColumn("distance_km", dist)


def truncating_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncated toward zero (-7 / 4 gives -1)."""
    q = (F.abs(numerator) / F.lit(int(denominator))).cast("long")
    return F.when(numerator < 0, -q).otherwise(q)


def limit_ok(amount: Column, card_limit: Column) -> Column:
    return F.coalesce(amount < card_limit, F.lit(False))


def score_ok(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(score > F.lit(rules.min_score), F.lit(False))


def with_rules(located: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All three rules against the stored anchor, with their working columns."""
    elapsed = epoch_seconds("txn_ts") - epoch_seconds("anchor_ts")
    return (
        located.withColumn("elapsed_s", elapsed)
        .withColumn("permitted_km", truncating_div(F.col("elapsed_s"), rules.seconds_per_km))
        .withColumn("limit_ok", limit_ok(F.col("amount"), F.col("card_limit")))
        .withColumn("score_ok", score_ok(F.col("score"), rules))
        .withColumn("speed_ok", F.coalesce(F.col("distance_km") < F.col("permitted_km"), F.lit(False)))
    )


def verdict(ok_all: Column) -> Column:
    return F.when(ok_all, F.lit(GENUINE)).otherwise(F.lit(FRAUD))


def fixed_profile_verdicts(ruled: DataFrame) -> DataFrame:
    """Verdicts against the stored profile, no anchor moving between messages."""
    ok_all = F.col("limit_ok") & F.col("score_ok") & F.col("speed_ok")
    return ruled.select("seq", "card_id", "limit_ok", "score_ok", "speed_ok", verdict(ok_all).alias("status"))
