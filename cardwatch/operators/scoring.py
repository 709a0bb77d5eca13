"""Sequential scoring: each card's messages in seq order against a moving anchor.

The anchor is the place and time of the card's last accepted transaction. It
moves only when a message is GENUINE, so a verdict depends on the verdicts
before it and no window function can express it. The recurrence runs as a
fold over rows partitioned by card and chunk and sorted by seq, in one
streaming ``mapInPandas`` pass per partition; everything that does not depend
on the anchor (decoding, the profile join, locations, the limit and score
rules) is computed by Spark before the fold, and the time and location of
every row are handed to it as plain numbers.

A card is one chunk unless it is split so that its chunks can be folded in
parallel (see :mod:`cardwatch.plans.replay`). The same recurrence, applied to
one card's rows at a time, serves the streaming query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cardwatch.config import DEFAULT_RULES, FRAUD, GENUINE, Rules
from cardwatch.functions.geo import attach_location, haversine_km_py
from cardwatch.functions.timeparse import epoch_seconds
from cardwatch.operators.rules import enrich_incoming, limit_ok, score_ok
from cardwatch.session import ship_package

SCORED_COLUMNS = [
    "seq",
    "card_id",
    "member_id",
    "amount",
    "postcode",
    "pos_id",
    "transaction_dt",
    "txn_ts",
    "card_limit",
    "score",
    "elapsed_s",
    "permitted_km",
    "distance_km",
    "limit_ok",
    "score_ok",
    "speed_ok",
    "is_late",
    "status",
    "reason",
]

# What the fold returns per message; txn_ts is put back by Spark from txn_epoch.
FOLD_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("card_id", StringType()),
        StructField("member_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("postcode", StringType()),
        StructField("pos_id", StringType()),
        StructField("transaction_dt", StringType()),
        StructField("txn_epoch", LongType()),
        StructField("card_limit", LongType()),
        StructField("score", IntegerType()),
        StructField("elapsed_s", LongType()),
        StructField("permitted_km", LongType()),
        StructField("distance_km", DoubleType()),
        StructField("limit_ok", BooleanType()),
        StructField("score_ok", BooleanType()),
        StructField("speed_ok", BooleanType()),
        StructField("is_late", BooleanType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("chunk", IntegerType()),
    ]
)

# Columns the fold reads: the message, its location, the anchor-free rules and
# the anchor the card starts from.
FOLD_INPUT = [
    "seq",
    "card_id",
    "member_id",
    "amount",
    "postcode",
    "pos_id",
    "transaction_dt",
    "txn_epoch",
    "card_limit",
    "score",
    "lat",
    "lon",
    "limit_ok",
    "score_ok",
    "anchor_epoch",
    "anchor_lat",
    "anchor_lon",
    "chunk",
]

ANCHOR_COLUMNS = ["card_id", "anchor_postcode", "anchor_dt", "anchor_ts", "anchor_seq"]


@dataclass
class Steps:
    """Per message, what the moving anchor decides; unknown numbers are NaN."""

    elapsed: np.ndarray
    permitted: np.ndarray
    distance: np.ndarray
    speed_ok: np.ndarray
    genuine: np.ndarray


def floats(column: pd.Series) -> list[float]:
    return column.to_numpy(dtype="float64", na_value=np.nan).tolist()


def follow_anchor(rows: pd.DataFrame, keys: list, passes: Sequence[bool], carry: tuple | None, rules: Rules,
                  judged: Callable[[int, bool, float], None] | None = None) -> tuple[Steps, tuple | None]:
    """Run the recurrence over rows ordered by key and seq; return its steps and the last (key, anchor).

    An anchor is (epoch seconds, lat, lon), NaN where unknown. A key's first row
    takes it from the row's anchor columns, unless ``carry`` holds that key's
    anchor from the rows before. ``passes`` says which rows pass the other rules,
    and is asked once per row in order. ``judged`` hears of every row's verdict
    and of the anchor's time before it.
    """
    times, lat, lon = (floats(rows[c]) for c in ("txn_epoch", "lat", "lon"))
    starts = list(zip(*(floats(rows[c]) for c in ("anchor_epoch", "anchor_lat", "anchor_lon"))))
    n = len(rows)
    steps = Steps(*(np.full(n, np.nan) for _ in range(3)), *(np.zeros(n, dtype=bool) for _ in range(2)))
    per_km, radius = rules.seconds_per_km, rules.earth_radius_km
    current, (a_t, a_lat, a_lon) = carry or (None, (np.nan,) * 3)
    for i in range(n):
        if keys[i] != current:
            current = keys[i]
            a_t, a_lat, a_lon = starts[i]
        p = d = None
        if a_t == a_t:
            e = int(times[i] - a_t)
            p = -(-e // per_km) if e < 0 else e // per_km
            steps.elapsed[i], steps.permitted[i] = e, p
        if a_lat == a_lat and a_lon == a_lon and lat[i] == lat[i] and lon[i] == lon[i]:
            d = steps.distance[i] = haversine_km_py(a_lat, a_lon, lat[i], lon[i], radius)
        passed = passes[i]
        steps.speed_ok[i] = d is not None and p is not None and d < p
        steps.genuine[i] = passed and steps.speed_ok[i]
        if judged:
            judged(i, bool(steps.genuine[i]), a_t)
        if steps.genuine[i]:
            a_t, a_lat, a_lon = times[i], lat[i], lon[i]
    return steps, (current, (a_t, a_lat, a_lon)) if n else carry


def _fold(rows: pd.DataFrame, carry: tuple | None, rules: Rules) -> tuple[pd.DataFrame, tuple | None]:
    """Score rows ordered by (card_id, chunk, seq); return them scored and the last (key, anchor)."""
    keys = list(zip(rows["card_id"].tolist(), rows["chunk"].tolist()))
    passes = (rows["limit_ok"] & rows["score_ok"]).tolist()
    steps, last = follow_anchor(rows, keys, passes, carry, rules)
    unknown_time = np.isnan(steps.elapsed)
    elapsed, permitted = (np.nan_to_num(x).astype("int64") for x in (steps.elapsed, steps.permitted))
    scored = rows.assign(
        elapsed_s=pd.arrays.IntegerArray(elapsed, unknown_time),
        permitted_km=pd.arrays.IntegerArray(permitted, unknown_time),
        distance_km=steps.distance,
        speed_ok=steps.speed_ok,
        is_late=pd.arrays.BooleanArray(elapsed < 0, unknown_time),
        status=np.where(steps.genuine, GENUINE, FRAUD),
        reason=np.where(np.isnan(steps.distance), "unknown_postcode", None),
    )
    return scored[FOLD_SCHEMA.names], last


def _fold_partitions(rules: Rules):
    def run(batches):
        carry = None
        for pdf in batches:
            scored, carry = _fold(pdf, carry, rules)
            yield scored

    return run


def scoring_rows(valid: DataFrame, lookup: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid messages of known cards with location, epoch and the anchor-free rules.

    The starting anchor (anchor_postcode, anchor_dt, anchor_ts) is the profile's.
    """
    enriched = enrich_incoming(valid, lookup)
    located = attach_location(enriched, places, "postcode", "lat", "lon")
    return (
        located.withColumn("txn_epoch", epoch_seconds("txn_ts"))
        .withColumn("limit_ok", limit_ok(F.col("amount"), F.col("card_limit")))
        .withColumn("score_ok", score_ok(F.col("score"), rules))
    )


def start_from_saved(rows: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Replace each card's starting anchor by its saved one when that is later in time.

    A null time counts earliest and the saved anchor wins ties; cards without a
    saved anchor keep the one on their rows.
    """
    if saved is None:
        return rows
    s = saved.select(
        "card_id",
        F.col("anchor_postcode").alias("_s_pc"),
        F.col("anchor_dt").alias("_s_dt"),
        F.col("anchor_ts").alias("_s_ts"),
        F.lit(True).alias("_s_has"),
    )
    joined = rows.join(s, on="card_id", how="left")
    use_saved = F.coalesce(F.col("_s_has"), F.lit(False)) & (
        F.col("anchor_ts").isNull() | (F.col("_s_ts").isNotNull() & (F.col("_s_ts") >= F.col("anchor_ts")))
    )
    return (
        joined.withColumn("anchor_postcode", F.when(use_saved, F.col("_s_pc")).otherwise(F.col("anchor_postcode")))
        .withColumn("anchor_dt", F.when(use_saved, F.col("_s_dt")).otherwise(F.col("anchor_dt")))
        .withColumn("anchor_ts", F.when(use_saved, F.col("_s_ts")).otherwise(F.col("anchor_ts")))
        .drop("_s_pc", "_s_dt", "_s_ts", "_s_has")
    )


def fold_input(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Attach the starting anchor's location and epoch, and keep the fold's columns."""
    located = attach_location(rows, places, "anchor_postcode", "anchor_lat", "anchor_lon")
    if "chunk" not in rows.columns:
        located = located.withColumn("chunk", F.lit(0))
    return located.withColumn("anchor_epoch", epoch_seconds("anchor_ts")).select(*FOLD_INPUT)


def score_in_order(fold_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run the fold; one output row per input row.

    Numbering the rows of each (card, chunk) by seq keeps them in one partition and
    in order; it shuffles them only where the join with the card profiles has not
    already. Each partition's Arrow batches are folded in one pass that
    carries the current card's anchor from batch to batch. No card's rows are
    ever gathered into one in-memory group: the sort spills to disk and the
    fold streams, so a card with a large share of the log costs time in its
    task but not memory. The partition count is left to the session and to
    adaptive execution, which may merge small partitions.
    """
    ship_package()
    ordered = fold_rows.withColumn("place", F.row_number().over(Window.partitionBy("card_id", "chunk").orderBy("seq")))
    return ordered.mapInPandas(_fold_partitions(rules), schema=FOLD_SCHEMA)


def finish_scored(folded: DataFrame, *others: str) -> DataFrame:
    """Scored rows in their published layout (txn_ts restored from the epoch), and ``others`` of their columns."""
    return folded.withColumn("txn_ts", F.timestamp_seconds("txn_epoch")).select(*SCORED_COLUMNS, *others)


def advanced_anchors(scored: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Each card's anchor after the scored rows: its GENUINE row with the largest seq.

    Cards without a GENUINE row keep their ``previous`` anchor, if any.
    """
    last = (
        scored.where(F.col("status") == F.lit(GENUINE))
        .groupBy("card_id")
        .agg(F.max_by(F.struct("postcode", "transaction_dt", "txn_ts", "seq"), F.col("seq")).alias("a"))
        .select(
            "card_id",
            F.col("a.postcode").alias("anchor_postcode"),
            F.col("a.transaction_dt").alias("anchor_dt"),
            F.col("a.txn_ts").alias("anchor_ts"),
            F.col("a.seq").alias("anchor_seq"),
        )
    )
    if previous is None:
        return last
    kept = previous.select(*ANCHOR_COLUMNS).join(last.select("card_id"), on="card_id", how="left_anti")
    return last.unionByName(kept)
