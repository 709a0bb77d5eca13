"""Card profiles: control limits, latest transactions and the profile join.

Every input here is a ledger (one row per transaction key). Kept rows are the
non-fraud ones: status not null and not exactly 'FRAUD' (case-sensitive, so
'fraud' and '' are kept). Rows are ranked per card newest first by their
strictly parsed time, unparseable times last and tied with each other.

The ranking filters on ``rank() <= n``, which Spark plans as a
WindowGroupLimit on both sides of the shuffle: each map task forwards at most
the newest n rows (plus ties) per card, so a card holding a large share of
the ledger does not ship all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, FRAUD, PROFILE_COLUMNS, Rules
from cardwatch.functions.geo import attach_location, haversine_km
from cardwatch.functions.timeparse import epoch_seconds, parse_day_first


def non_fraud(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose status is not null and not exactly 'FRAUD'."""
    return ledger.where(F.col("status").isNotNull() & (F.col("status") != F.lit(FRAUD)))


def _newest_first() -> Window:
    return Window.partitionBy("card_id").orderBy(F.col("txn_ts").desc_nulls_last())


def ranked_recent(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kept rows with rank at most ``rules.recent_n`` per card, with txn_ts and txn_rank."""
    kept = non_fraud(ledger).withColumn("txn_ts", parse_day_first("transaction_dt"))
    return kept.withColumn("txn_rank", F.rank().over(_newest_first())).where(F.col("txn_rank") <= rules.recent_n)


def recent_transactions(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each card's newest kept rows up to rank n, every row tied at the cut included."""
    return ranked_recent(ledger, rules).select("card_id", "amount", "transaction_dt", "txn_rank")


def _latest_struct():
    # Newest by time (null oldest); ties to the larger amount, postcode text and
    # time text. Struct ordering puts null fields lowest, so nulls lose.
    return F.max(F.struct("txn_ts", "amount", "postcode", "transaction_dt"))


def limits_and_latest(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Control limit and latest kept row per card in one pass over the ledger.

    The latest row always has rank 1, so it is among the rows behind the limit
    and both come out of one ranking and one aggregate on card_id.
    """
    ranked = ranked_recent(ledger, rules)
    stats = ranked.groupBy("card_id").agg(
        F.avg("amount").alias("average"),
        F.stddev_pop("amount").alias("stddev"),
        _latest_struct().alias("latest"),
    )
    return stats.select(
        "card_id",
        "average",
        "stddev",
        (F.col("average") + F.lit(rules.sigmas) * F.col("stddev")).alias("ucl"),
        F.col("latest.transaction_dt").alias("transaction_dt"),
        F.col("latest.postcode").alias("postcode"),
        F.col("latest.amount").alias("latest_amount"),
    )


def card_limits(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upper control limit per card: mean + sigmas * population stddev of its recent amounts.

    Nulls are left out of mean and deviation; one row gives deviation 0; a card
    whose recent amounts are all null gets null for all three.
    """
    return limits_and_latest(ledger, rules).select("card_id", "average", "stddev", "ucl")


def latest_transactions(ledger: DataFrame) -> DataFrame:
    """Each card's newest kept row: its time text, postcode and amount.

    A plain aggregate with map-side partial maxima: no window and no sort.
    """
    kept = non_fraud(ledger).withColumn("txn_ts", parse_day_first("transaction_dt"))
    latest = kept.groupBy("card_id").agg(_latest_struct().alias("latest"))
    return latest.select(
        "card_id",
        F.col("latest.transaction_dt").alias("transaction_dt"),
        F.col("latest.postcode").alias("postcode"),
        F.col("latest.amount").alias("amount"),
    )


def truncated_limit(ucl: Column | str = "ucl") -> Column:
    """The stored limit: ucl rounded to 6 places (so float noise cannot push a
    whole-number limit down by one), then truncated toward zero."""
    return F.round(ucl, 6).cast("long")


def build_profile(members: DataFrame, card_stats: DataFrame, scores: DataFrame) -> DataFrame:
    """Profile rows: members joined to limits and latest on card_id, then to scores on member_id.

    Plain inner joins on exact text: repeated member or score rows multiply
    profile rows; cards without kept history and members without a score row
    drop out. ``card_stats`` is the output of :func:`limits_and_latest`.
    """
    joined = members.join(card_stats, on="card_id", how="inner").join(scores, on="member_id", how="inner")
    return joined.select(
        "card_id",
        "member_id",
        F.col("joindate").alias("joining_date"),
        F.col("last_update").alias("purchase_date"),
        "country",
        "city",
        F.col("latest_amount").cast("long").alias("amount"),
        "postcode",
        F.col("transaction_dt").alias("transaction_date"),
        truncated_limit().alias("card_limit"),
        F.col("score").cast("int").alias("score"),
    )


def profile_refresh(ledger: DataFrame, members: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild every card's profile from a ledger."""
    return build_profile(members, limits_and_latest(ledger, rules), scores)


def profile_text_lines(profile: DataFrame) -> DataFrame:
    """The profile as text lines: columns joined by U+0001, null written as \\N."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in PROFILE_COLUMNS]
    return profile.select(F.concat_ws("\u0001", *fields).alias("line"))


def card_lookup(profile: DataFrame) -> DataFrame:
    """One scoring row per card in the profile.

    card_limit and the anchor are the same on all of a card's profile rows; the
    lowest non-null score counts. A card is known only when some row has a
    non-null score. anchor_ts is the anchor text read strictly in UTC.
    """
    per_card = profile.groupBy("card_id").agg(
        F.max("card_limit").alias("card_limit"),
        F.min("score").alias("score"),
        F.max("postcode").alias("anchor_postcode"),
        F.max("transaction_date").alias("anchor_dt"),
    )
    return per_card.withColumn("anchor_ts", parse_day_first("anchor_dt"))


def duplicate_cards(profile: DataFrame) -> DataFrame:
    """Cards with more than one profile row: the check before publishing a profile."""
    counts = profile.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.countDistinct("member_id").alias("distinct_members"),
        F.countDistinct("score").alias("distinct_scores"),
    )
    return counts.where(F.col("profile_rows") > 1)


def profile_coverage(history: DataFrame, members: DataFrame, scores: DataFrame, profile: DataFrame) -> DataFrame:
    """For every card in members or history: issued, has non-fraud history, has a scored member, profile rows."""
    issued = members.groupBy("card_id").agg(F.lit(True).alias("in_members"))
    history_cards = history.groupBy("card_id").agg(
        F.max(F.col("status").isNotNull() & (F.col("status") != F.lit(FRAUD))).alias("has_non_fraud")
    )
    scored_members = scores.where(F.col("score").isNotNull()).select("member_id").distinct()
    scored_cards = (
        members.join(scored_members, on="member_id", how="left_semi")
        .select("card_id")
        .distinct()
        .withColumn("has_score", F.lit(True))
    )
    rows = profile.groupBy("card_id").agg(F.count(F.lit(1)).alias("profile_rows"))
    cards = issued.join(history_cards, on="card_id", how="full_outer")
    cards = cards.join(scored_cards, on="card_id", how="left").join(rows, on="card_id", how="left")
    return cards.select(
        "card_id",
        F.coalesce("in_members", F.lit(False)).alias("in_members"),
        F.coalesce("has_non_fraud", F.lit(False)).alias("has_non_fraud"),
        F.coalesce("has_score", F.lit(False)).alias("has_score"),
        F.coalesce("profile_rows", F.lit(0)).cast("long").alias("profile_rows"),
    )


def velocity_profile(ledger: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each card's typical gap between accepted ledger rows, and its pace where the place changed.

    Accepted rows are non-fraud rows with a valid time, ordered by time and then
    amount. A gap of more than 0 km is a move; its pace is seconds per km. Cards
    with fewer than two accepted rows have no gap and are absent.
    """
    accepted = attach_location(non_fraud(ledger).withColumn("at", epoch_seconds(parse_day_first("transaction_dt"))), places, "postcode", "lat", "lon")
    order = Window.partitionBy("card_id").orderBy("at", F.col("amount").asc_nulls_first())
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in ("at", "lat", "lon")]
    gaps = accepted.where("at is not null").select("card_id", "at", "lat", "lon", *following).where("next_at is not null")
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("next_lat"), F.col("next_lon"), rules.earth_radius_km)
    paced = gaps.withColumn("seconds", F.col("next_at") - F.col("at")).withColumn("km", km).withColumn(
        "pace", F.when(F.col("km") > 0, F.col("seconds") / F.col("km")))
    return paced.groupBy("card_id").agg(
        F.count("*").alias("gaps"), F.median("seconds").alias("typical_gap_s"), F.count("pace").alias("moves"),
        F.median("pace").alias("typical_s_per_km"), F.min("pace").alias("lowest_s_per_km"))
