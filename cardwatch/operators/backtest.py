"""Past transactions judged by the rules as they stood just before each of them.

For every ledger row the control limit and the anchor come from its card's
earlier accepted rows alone. The newest of these are found in two steps, so
that a card with a large share of the ledger is spread over many tasks: within
each day of a card, and over the card's days, each of which is one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, FRAUD, GENUINE, Rules
from cardwatch.functions.geo import attach_location, haversine_km
from cardwatch.functions.timeparse import epoch_seconds, parse_day_first
from cardwatch.operators.profile import truncated_limit
from cardwatch.operators.rules import limit_ok, score_ok, truncating_div, verdict

BACKTEST_COLUMNS = ["card_id", "amount", "transaction_dt", "recorded", "card_limit", "score", "elapsed_s", "distance_km",
                    "limit_ok", "score_ok", "speed_ok", "verdict"]
DAY_SECONDS = 86_400


def _newest(moments: Column, n: int) -> Column:
    """The last ``n`` entries of an array in time order."""
    return F.slice(moments, F.greatest(F.size(moments) - n + 1, F.lit(1)), n)


def _newest_before(rows: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """Add ``upto`` and ``before``: the newest ``n`` of all ``moments`` up to each row, and before it.

    ``moments`` is an array in time order, null where a row has none; ``upto`` is null there too.
    ``anchor_before`` is the last ``anchor`` before the row.
    """
    some = F.col("moments").isNotNull()
    own = Window.partitionBy(*keys, some).orderBy(order).rowsBetween(1 - n, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = F.when(some, _newest(F.flatten(F.collect_list("moments").over(own)), n))
    return rows.repartition(*keys).withColumn("upto", upto).withColumns({
        "before": F.last("upto", ignorenulls=True).over(earlier), "anchor_before": F.last("anchor", ignorenulls=True).over(earlier)})


def _amount_stats(past: Column, rules: Rules) -> Column:
    """Count, mean and squared deviations of the amounts ranked within ``recent_n``, ties at the cut included."""
    start = F.struct(F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("spread"))

    def add(sums: Column, moment: Column) -> Column:
        n = sums["n"] + moment["n"]
        gap = moment["mean"] - sums["mean"]
        merged = F.struct(
            (sums["rows"] + moment["rows"]).alias("rows"), n.alias("n"),
            F.when(n > 0, sums["mean"] + gap * moment["n"] / n).otherwise(0.0).alias("mean"),
            F.when(n > 0, sums["spread"] + moment["spread"] + gap * gap * sums["n"] * moment["n"] / n).otherwise(0.0).alias("spread"))
        return F.when(sums["rows"] < rules.recent_n, merged).otherwise(sums)

    return F.aggregate(F.reverse(past), start, add)


def past_stats(timed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(card_id, at, stats, anchor): what the rules need of a card's accepted rows before each second that has any row.

    Rows of one second share their past. ``stats`` sums up the newest amounts,
    ``anchor`` has the time and postcode of the row that ranks as latest.

    A day's first seconds need only the sums of the days before. The list of
    earlier seconds behind these sums is shuffled for those days alone in which
    another second follows one with accepted rows.
    """
    n = rules.recent_n
    accepted = F.col("status").isNotNull() & (F.col("status") != FRAUD)
    amount = F.when(accepted, F.col("amount"))
    # As a struct a missing card equals itself in a plain join, and the seconds are computed once for both sides of it.
    card = F.struct("card_id").alias("card")
    moment = F.struct("rows", "n", F.coalesce("mean", F.lit(0.0)).alias("mean"), F.coalesce("spread", F.lit(0.0)).alias("spread"))
    some = F.col("rows") > 0
    seconds = timed.groupBy(card, "at").agg(
        F.count(F.when(accepted, 1)).alias("rows"), F.count(amount).alias("n"), F.avg(amount).alias("mean"),
        (F.var_pop(amount) * F.count(amount)).alias("spread"),
        F.max(F.when(accepted, F.struct("amount", "postcode"))).alias("latest"),
    ).select("card", "at", F.expr(f"at div {DAY_SECONDS}").alias("day"), F.when(some, F.array(moment)).alias("moments"),
             F.when(some, F.struct("at", "latest.postcode")).alias("anchor")).where("day is not null")

    within = _newest_before(seconds, ["card", "day"], "at", n)
    days = within.groupBy("card", "day").agg(
        F.max_by("upto", F.when(F.col("upto").isNotNull(), F.col("at"))).alias("moments"), F.max("anchor").alias("anchor"),
        F.max(F.col("before").isNotNull()).alias("mixed"))
    carried = _newest_before(days, ["card"], "day", n).select(
        "card", "day", F.when(F.col("mixed"), F.col("before")).alias("carried"), _amount_stats(F.col("before"), rules).alias("carried_stats"),
        F.col("anchor_before").alias("carried_anchor"))
    joined = within.join(carried, ["card", "day"])
    past = F.when(F.col("carried").isNull(), F.col("before")).otherwise(_newest(F.concat("carried", "before"), n))
    stats = F.when(F.col("before").isNull(), F.col("carried_stats")).otherwise(_amount_stats(past, rules))
    return joined.select("card.card_id", "at", stats.alias("stats"), F.coalesce("anchor_before", "carried_anchor").alias("anchor")).where("anchor is not null")


def judged_history(ledger: DataFrame, members: DataFrame, scores: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger rows recorded as GENUINE or FRAUD with the rules' verdict from the rows before them.

    Rows without a valid time are left out, and so are those whose card has no
    accepted row of an earlier second. The anchor follows recorded statuses,
    never verdicts. ``average`` and ``deviation`` are those of the past amounts.
    """
    timed = ledger.withColumn("at", epoch_seconds(parse_day_first("transaction_dt"))).where("at is not null")
    past = past_stats(timed, rules).select(F.col("card_id").alias("_card"), F.col("at").alias("_at"), "stats", "anchor")
    holders = members.join(scores, "member_id").groupBy("card_id").agg(F.min("score").cast("int").alias("score"))
    rows = (timed.where(F.col("status").isin(GENUINE, FRAUD))
            .join(past, F.col("card_id").eqNullSafe(F.col("_card")) & (F.col("at") == F.col("_at")))
            .withColumn("anchor_postcode", F.col("anchor.postcode"))
            .join(holders, "card_id", "left"))
    located = attach_location(attach_location(rows, places, "postcode", "lat", "lon"), places, "anchor_postcode", "anchor_lat", "anchor_lon")
    some = F.col("stats.n") > 0
    measured = located.select(
        "card_id", "amount", "transaction_dt", F.col("status").alias("recorded"), "score",
        F.when(some, F.col("stats.mean")).alias("average"),
        F.when(some, F.sqrt(F.col("stats.spread") / F.col("stats.n"))).alias("deviation"),
        (F.col("at") - F.col("anchor.at")).alias("elapsed_s"),
        haversine_km(F.col("anchor_lat"), F.col("anchor_lon"), F.col("lat"), F.col("lon"), rules.earth_radius_km).alias("distance_km"))
    limited = measured.withColumn("card_limit", _limit(rules.sigmas))
    checked = limited.select("*", _limit_passes(rules).alias("limit_ok"), score_ok(F.col("score"), rules).alias("score_ok"),
                             _speed_passes(rules).alias("speed_ok"))
    return checked.withColumn("verdict", verdict(F.col("limit_ok") & F.col("score_ok") & F.col("speed_ok")))


def _limit(sigmas: float) -> Column:
    return truncated_limit(F.col("average") + F.lit(float(sigmas)) * F.col("deviation"))


def _limit_passes(rules: Rules) -> Column:
    return limit_ok(F.col("amount"), _limit(rules.sigmas))


def _speed_passes(rules: Rules) -> Column:
    return F.coalesce(F.col("distance_km") < truncating_div(F.col("elapsed_s"), rules.seconds_per_km), F.lit(False))


def compare_settings(judged: DataFrame, sigmas: Iterable[int], min_scores: Iterable[int], seconds_per_km: Iterable[int]) -> DataFrame:
    """Caught and missed fraud, refused and passed genuine rows under every combination of settings.

    Each row is tested once per setting, not per combination. Rows that pass the
    same settings are counted together, and these few counts are added up for
    every combination. An empty history gives zeros.
    """
    tests = {f"limit_{s}": _limit_passes(Rules(sigmas=s)) for s in sigmas}
    tests |= {f"score_{m}": score_ok(F.col("score"), Rules(min_score=m)) for m in min_scores}
    tests |= {f"speed_{k}": _speed_passes(Rules(seconds_per_km=k)) for k in seconds_per_km}
    patterns = judged.groupBy("recorded", *(test.alias(name) for name, test in tests.items())).agg(F.count(F.lit(1)).alias("n"))

    def total(recorded: str, accepted: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("recorded") == recorded) & accepted, F.col("n"))), F.lit(0))

    lines = []
    for s in sigmas:
        for m in min_scores:
            for k in seconds_per_km:
                genuine = F.col(f"limit_{s}") & F.col(f"score_{m}") & F.col(f"speed_{k}")
                lines.append(F.struct(
                    F.lit(s).alias("sigmas"), F.lit(m).alias("min_score"), F.lit(k).alias("seconds_per_km"),
                    total(FRAUD, ~genuine).alias("caught"), total(FRAUD, genuine).alias("missed"),
                    total(GENUINE, ~genuine).alias("refused"), total(GENUINE, genuine).alias("passed")))
    return patterns.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))
