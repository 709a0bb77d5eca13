"""Jobs that hold the rules against recorded history, and DuckDB SQL for what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.geo import locations
from cardwatch.operators import backtest as B
from cardwatch.operators.ledger import collapse_history
from cardwatch.plans.jobs import DUCKDB_LEDGER, DUCKDB_STRICT_TIME, inputs
from cardwatch.session import run_dir
from cardwatch.sources.tables import publish_and_read


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    ledger = publish_and_read(collapse_history(t.history), f"{run_dir(spark, 'backtest')}/ledger")
    return B.judged_history(ledger, t.members, t.scores, locations(t.geo))


def history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past transaction with its recorded status and the verdict of the rules as they stood just before it."""
    return _judged(spark, data_dir).select(*B.BACKTEST_COLUMNS)


def rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud caught and genuine transactions refused on history, for 27 settings of the three rules."""
    return B.compare_settings(_judged(spark, data_dir), sigmas=[2, 3, 4], min_scores=[100, 200, 300], seconds_per_km=[2, 4, 8])


_JUDGED = f"""{DUCKDB_LEDGER},
timed AS (SELECT *, {DUCKDB_STRICT_TIME.format(c='transaction_dt')} AS ts FROM ledger),
judged AS (SELECT * FROM timed WHERE ts IS NOT NULL AND status IN ('GENUINE', 'FRAUD')),
earlier AS (
  SELECT j.card_id, j.ts, k.ts AS past_ts, k.amount, k.postcode,
    rank() OVER (PARTITION BY j.card_id, j.ts ORDER BY k.ts DESC) AS r,
    row_number() OVER (PARTITION BY j.card_id, j.ts ORDER BY k.ts DESC, k.amount DESC NULLS LAST, k.postcode DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT card_id, ts FROM judged) j JOIN kept k ON k.card_id IS NOT DISTINCT FROM j.card_id AND k.ts < j.ts),
past AS (
  SELECT card_id, ts, avg(amount) AS average, stddev_pop(amount) AS deviation,
    max(past_ts) AS past_ts, max(postcode) FILTER (WHERE rn = 1) AS past_postcode
  FROM earlier WHERE r <= 10 GROUP BY card_id, ts),
holders AS (SELECT card_id, min(score) AS score FROM card_members JOIN member_scores USING (member_id) GROUP BY card_id),
places AS (SELECT postcode, any_value(lat) AS lat, any_value(lon) AS lon FROM postcode_geo GROUP BY postcode),
measured AS (
  SELECT j.card_id, j.amount, j.transaction_dt, j.status AS recorded, h.score, p.average, p.deviation,
    CAST(epoch(j.ts) - epoch(p.past_ts) AS BIGINT) AS elapsed_s,
    2 * 6371.0 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 ELSE haversine END)) AS distance_km
  FROM judged j JOIN past p ON p.card_id IS NOT DISTINCT FROM j.card_id AND p.ts = j.ts
  LEFT JOIN holders h ON h.card_id = j.card_id
  LEFT JOIN places a ON a.postcode = p.past_postcode LEFT JOIN places b ON b.postcode = j.postcode,
  LATERAL (SELECT sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2 AS haversine)),
settings AS (
  SELECT CAST(s AS INTEGER) AS sigmas, CAST(m AS INTEGER) AS min_score, CAST(k AS INTEGER) AS seconds_per_km
  FROM unnest([2, 3, 4]) a(s), unnest([100, 200, 300]) b(m), unnest([2, 4, 8]) c(k)),
tested AS (
  SELECT *, CAST(trunc(round(average + sigmas * deviation, 6)) AS BIGINT) AS card_limit,
    coalesce(amount < trunc(round(average + sigmas * deviation, 6)), false) AS limit_ok,
    coalesce(score > min_score, false) AS score_ok,
    coalesce(distance_km < trunc(elapsed_s / seconds_per_km), false) AS speed_ok
  FROM measured, settings)"""

HISTORY_BACKTEST_SQL = f"""WITH {_JUDGED}
SELECT card_id, amount, transaction_dt, recorded, card_limit, score, elapsed_s, distance_km, limit_ok, score_ok, speed_ok,
  CASE WHEN limit_ok AND score_ok AND speed_ok THEN 'GENUINE' ELSE 'FRAUD' END AS verdict
FROM tested WHERE sigmas = 3 AND min_score = 200 AND seconds_per_km = 4"""

RULE_TUNING_SQL = f"""WITH {_JUDGED},
verdicts AS (SELECT *, limit_ok AND score_ok AND speed_ok AS genuine FROM tested)
SELECT sigmas, min_score, seconds_per_km,
  count(*) FILTER (WHERE recorded = 'FRAUD' AND NOT genuine) AS caught,
  count(*) FILTER (WHERE recorded = 'FRAUD' AND genuine) AS missed,
  count(*) FILTER (WHERE recorded = 'GENUINE' AND NOT genuine) AS refused,
  count(*) FILTER (WHERE recorded = 'GENUINE' AND genuine) AS passed
FROM settings LEFT JOIN verdicts USING (sigmas, min_score, seconds_per_km) GROUP BY ALL"""
