"""Monitoring and audit reports over history, profiles and scored rows.

Every report is an aggregate or join that Spark plans with map-side partial
aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import FRAUD, GENUINE
from cardwatch.functions.keys import content_crc_key, sum_crc_key
from cardwatch.functions.timeparse import day_first_date, parse_day_first
from cardwatch.operators.ledger import HISTORY_COLUMNS
from cardwatch.operators.profile import card_lookup

HISTORY_DEFECTS = [
    "unparseable_date",
    "null_status",
    "other_status",
    "null_amount",
    "nonpositive_amount",
    "null_member",
    "unknown_card",
    "unknown_postcode",
    "repeated_row",
]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def history_quality(history: DataFrame, members: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows of the history dump showing each of nine defects, all nine always present.

    Repeated rows are counted with one aggregate over all seven columns (rows
    beyond the first of each identical group), and so are the defects that a row
    shows by itself. Cards and postcodes are counted before they are looked up,
    so that no row of a busy card takes part in a join.
    """
    status = F.col("status")
    flags = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_if(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    totals = flags.agg(
        rows_if(parse_day_first("transaction_dt").isNull()).alias("unparseable_date"),
        rows_if(status.isNull()).alias("null_status"),
        rows_if(status.isNotNull() & ~status.isin(GENUINE, FRAUD)).alias("other_status"),
        rows_if(F.col("amount").isNull()).alias("null_amount"),
        rows_if(F.col("amount") <= 0).alias("nonpositive_amount"),
        rows_if(F.col("member_id").isNull()).alias("null_member"),
        F.sum(n - 1).alias("repeated_row"),
    )

    def unmatched(column, known, defect):
        counts = history.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return counts.join(known.select(column), column, "left_anti").agg(F.sum("n").alias(defect))

    totals = totals.crossJoin(unmatched("card_id", members, "unknown_card")).crossJoin(unmatched("postcode", geo, "unknown_postcode"))
    stack = ", ".join(f"'{d}', `{d}`" for d in HISTORY_DEFECTS)
    return totals.selectExpr(f"stack({len(HISTORY_DEFECTS)}, {stack}) as (defect, rows)").select(
        "defect", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def unknown_postcodes(history: DataFrame, valid: DataFrame, geo: DataFrame) -> DataFrame:
    """Postcodes used by history or valid messages that match no location, with their row counts."""
    used = history.select("postcode", F.lit(1).alias("h"), F.lit(0).alias("m")).unionByName(
        valid.select("postcode", F.lit(0).alias("h"), F.lit(1).alias("m"))
    )
    counts = used.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.sum("h").cast("long").alias("history_rows"), F.sum("m").cast("long").alias("message_rows")
    )
    return counts.join(geo.select("postcode"), on="postcode", how="left_anti")


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq")
    )


def rule_failure_counts(scored: DataFrame) -> DataFrame:
    """Failures and sole failures of each rule in scored rows, all three rules present."""
    lim, sco, spd = ~F.col("limit_ok"), ~F.col("score_ok"), ~F.col("speed_ok")
    totals = scored.agg(
        _count_if(lim).alias("limit_f"),
        _count_if(lim & ~sco & ~spd).alias("limit_s"),
        _count_if(sco).alias("score_f"),
        _count_if(sco & ~lim & ~spd).alias("score_s"),
        _count_if(spd).alias("speed_f"),
        _count_if(spd & ~lim & ~sco).alias("speed_s"),
    )
    return totals.selectExpr(
        "stack(3, 'limit', limit_f, limit_s, 'score', score_f, score_s, 'speed', speed_f, speed_s)"
        " as (rule, failures, sole_failures)"
    ).select("rule", F.col("failures").cast("long"), F.col("sole_failures").cast("long"))


def daily_verdict_counts(scored: DataFrame, unknown: DataFrame) -> DataFrame:
    """Per UTC day of the transaction time: genuine, fraud, unknown-card and late messages."""
    s = scored.select(
        day_first_date("transaction_dt").alias("day"),
        (F.col("status") == F.lit(GENUINE)).cast("int").alias("g"),
        (F.col("status") == F.lit(FRAUD)).cast("int").alias("f"),
        F.lit(0).alias("u"),
        F.coalesce(F.col("is_late"), F.lit(False)).cast("int").alias("l"),
    )
    u = unknown.select(
        day_first_date("transaction_dt").alias("day"),
        F.lit(0).alias("g"),
        F.lit(0).alias("f"),
        F.lit(1).alias("u"),
        F.lit(0).alias("l"),
    )
    return s.unionByName(u).groupBy("day").agg(
        F.sum("g").cast("long").alias("genuine"),
        F.sum("f").cast("long").alias("fraud"),
        F.sum("u").cast("long").alias("unknown"),
        F.sum("l").cast("long").alias("late"),
    )


def card_verdict_summary(scored: DataFrame, profile: DataFrame) -> DataFrame:
    """Per scored card: counts by verdict and lateness, and where and when it was last accepted."""
    genuine_last = F.max_by(
        F.struct("seq", "postcode", "transaction_dt"), F.when(F.col("status") == F.lit(GENUINE), F.col("seq"))
    )
    per_card = scored.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("scored"),
        _count_if(F.col("status") == F.lit(GENUINE)).alias("genuine"),
        _count_if(F.col("status") == F.lit(FRAUD)).alias("fraud"),
        _count_if(F.col("is_late")).alias("late"),
        genuine_last.alias("g"),
    )
    anchors = card_lookup(profile).select("card_id", "anchor_postcode", "anchor_dt")
    joined = per_card.join(anchors.withColumnRenamed("anchor_postcode", "p_pc").withColumnRenamed("anchor_dt", "p_dt"),
                           on="card_id", how="left")
    has = F.col("g.seq").isNotNull()
    return joined.select(
        "card_id",
        F.col("scored").cast("long"),
        F.col("genuine").cast("long"),
        F.col("fraud").cast("long"),
        F.col("late").cast("long"),
        F.when(has, F.col("g.seq")).alias("last_genuine_seq"),
        F.when(has, F.col("g.postcode")).otherwise(F.col("p_pc")).alias("anchor_postcode"),
        F.when(has, F.col("g.transaction_dt")).otherwise(F.col("p_dt")).alias("anchor_dt"),
    )


def late_duplicate_report(scored: DataFrame) -> DataFrame:
    """Scored messages that arrived late or repeat an earlier message's card, amount and time."""
    firsts = scored.groupBy("card_id", "amount", "transaction_dt").agg(F.min("seq").alias("first_seq"))
    marked = scored.join(firsts, on=["card_id", "amount", "transaction_dt"], how="inner")
    marked = marked.withColumn("is_repeat", F.col("seq") != F.col("first_seq")).withColumn(
        "is_late", F.coalesce(F.col("is_late"), F.lit(False))
    )
    return marked.where(F.col("is_late") | F.col("is_repeat")).select(
        "seq", "card_id", "transaction_dt", "first_seq", "is_late", "is_repeat", "status"
    )


def verdict_feed(scored: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every valid message with its verdict; limit, score and distance only when accepted."""
    genuine = F.col("status") == F.lit(GENUINE)
    s = scored.select(
        "seq",
        "card_id",
        "transaction_dt",
        "amount",
        "postcode",
        "status",
        F.when(genuine, F.col("card_limit")).alias("card_limit"),
        F.when(genuine, F.col("score")).alias("score"),
        F.when(genuine, F.col("distance_km")).alias("distance_km"),
    )
    u = unknown.select(
        "seq",
        "card_id",
        "transaction_dt",
        "amount",
        "postcode",
        "status",
        F.lit(None).cast("long").alias("card_limit"),
        F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("double").alias("distance_km"),
    )
    return s.unionByName(u)


def anchor_effect(scored: DataFrame, fixed: DataFrame) -> DataFrame:
    """Messages whose sequential verdict differs from the fixed-profile verdict."""
    a = scored.select("seq", "card_id", F.col("status").alias("sequential_status"),
                      F.col("speed_ok").alias("sequential_speed_ok"))
    b = fixed.select("seq", F.col("status").alias("fixed_status"), F.col("speed_ok").alias("fixed_speed_ok"))
    joined = a.join(b, on="seq", how="inner")
    return joined.where(F.col("sequential_status") != F.col("fixed_status")).select(
        "seq", "card_id", "sequential_status", "fixed_status", "sequential_speed_ok", "fixed_speed_ok"
    )


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cards whose presence, limit, anchor postcode or anchor time differ between two profiles."""

    def per_card(p: DataFrame, tag: str) -> DataFrame:
        return p.groupBy("card_id").agg(
            F.max("card_limit").alias(f"{tag}_limit"),
            F.max("postcode").alias(f"{tag}_postcode"),
            F.max("transaction_date").alias(f"{tag}_dt"),
            F.lit(True).alias(f"{tag}_has"),
        )

    j = per_card(before, "old").join(per_card(after, "new"), on="card_id", how="full_outer")
    differs = (
        ~F.col("old_has").eqNullSafe(F.col("new_has"))
        | ~F.col("old_limit").eqNullSafe(F.col("new_limit"))
        | ~F.col("old_postcode").eqNullSafe(F.col("new_postcode"))
        | ~F.col("old_dt").eqNullSafe(F.col("new_dt"))
    )
    return j.where(differs).select("card_id", "old_limit", "new_limit", "old_postcode", "new_postcode", "old_dt", "new_dt")


def advance_profile(profile: DataFrame, anchors: DataFrame) -> DataFrame:
    """The profile with postcode and transaction_date moved to each card's advanced anchor.

    ``anchors`` holds one row per card that had a GENUINE message (its largest
    seq); amount, limit, score and member fields stay as they were.
    """
    a = anchors.select("card_id", F.col("anchor_postcode").alias("_a_pc"), F.col("anchor_dt").alias("_a_dt"),
                       F.lit(True).alias("_a_has"))
    j = profile.join(a, on="card_id", how="left")
    moved = F.coalesce(F.col("_a_has"), F.lit(False))
    return (
        j.withColumn("postcode", F.when(moved, F.col("_a_pc")).otherwise(F.col("postcode")))
        .withColumn("transaction_date", F.when(moved, F.col("_a_dt")).otherwise(F.col("transaction_date")))
        .select(*profile.columns)
    )


def sum_key_table(history: DataFrame) -> DataFrame:
    """Distinct (card_id, amount) pairs of history with the sum key."""
    pairs = history.select("card_id", "amount").distinct()
    return pairs.withColumn("unique_id", sum_crc_key(F.col("card_id"), F.col("amount")))


def sum_key_collisions(history: DataFrame) -> DataFrame:
    """Sum-key values reached by two or more distinct (card_id, amount) pairs."""
    keyed = history.select("card_id", "amount", sum_crc_key(F.col("card_id"), F.col("amount")).alias("unique_id"))
    per_pair = keyed.where(F.col("unique_id").isNotNull()).groupBy("unique_id", "card_id", "amount").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_pair.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("n").cast("long").alias("history_rows")
    )
    return per_key.where(F.col("pairs") >= 2)


def content_key_table(valid: DataFrame) -> DataFrame:
    """Valid messages with the content key."""
    return valid.select(
        "seq", "card_id", content_crc_key(F.col("card_id"), F.col("amount"), F.col("txn_ts")).alias("unique_id")
    )


def content_key_collisions(valid: DataFrame) -> DataFrame:
    """Content-key values reached by two or more distinct (card_id, amount, transaction_dt) identities."""
    keyed = valid.select(
        "card_id", "amount", "transaction_dt",
        content_crc_key(F.col("card_id"), F.col("amount"), F.col("txn_ts")).alias("unique_id"),
    )
    per_identity = keyed.groupBy("unique_id", "card_id", "amount", "transaction_dt").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_identity.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("identities"), F.sum("n").cast("long").alias("messages")
    )
    return per_key.where(F.col("identities") >= 2)


def member_exposure(scored: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: cards held, scored messages across them, verdicts and accepted spend.

    A member can hold several cards that share one score, so reviews look at
    the member across cards. Scored rows are first reduced to one row per card
    (map-side partial aggregation), so a card with a large share of the
    messages is a single row before it meets the member table; a card held by
    several members counts for each of them.
    """
    per_card = scored.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("scored"),
        _count_if(F.col("status") == F.lit(GENUINE)).alias("genuine"),
        _count_if(F.col("status") == F.lit(FRAUD)).alias("fraud"),
        F.sum(F.when(F.col("status") == F.lit(GENUINE), F.col("amount"))).alias("genuine_amount"),
        F.max(F.when(F.col("status") == F.lit(GENUINE), F.col("seq"))).alias("last_genuine_seq"),
    )
    holders = members.select("member_id", "card_id").distinct()
    joined = holders.join(per_card, on="card_id", how="left")
    return joined.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("long").alias("scored"),
        F.coalesce(F.sum("genuine"), F.lit(0)).cast("long").alias("genuine"),
        F.coalesce(F.sum("fraud"), F.lit(0)).cast("long").alias("fraud"),
        F.coalesce(F.sum("genuine_amount"), F.lit(0.0)).alias("genuine_amount"),
        F.max("last_genuine_seq").alias("last_genuine_seq"),
    )
