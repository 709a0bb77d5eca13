"""Jobs over the screening tables, each a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that publish
tables write them as new versions under a run folder inside the session's
shared checkpoint folder and return what they published, read back from
storage. Intermediate results that several steps reuse (the profile, the
scored rows) are published once and read back, which also cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, GEO, HISTORY, MEMBERS, MESSAGES, SCORES, Rules
from cardwatch.functions.decode import classify_messages, rejected_messages, valid_messages
from cardwatch.functions.geo import locations
from cardwatch.functions.keys import random_key
from cardwatch.functions.timeparse import epoch_seconds, parse_day_first
from cardwatch.operators import ledger as L
from cardwatch.operators import profile as P
from cardwatch.operators import reports as R
from cardwatch.operators import rules as RU
from cardwatch.operators.compromise import compromise_points as find_compromise_points
from cardwatch.session import run_dir
from cardwatch.sources.tables import publish, publish_and_read, read_table, spread


@dataclass
class Inputs:
    history: DataFrame
    messages: DataFrame
    members: DataFrame
    scores: DataFrame
    geo: DataFrame


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        history=spread(read_table(spark, data_dir, HISTORY)),
        messages=spread(read_table(spark, data_dir, MESSAGES)),
        members=read_table(spark, data_dir, MEMBERS),
        scores=read_table(spark, data_dir, SCORES),
        geo=read_table(spark, data_dir, GEO),
    )


# ---------------------------------------------------------------- ledger and profile


def history_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with rows of one transaction key collapsed: the ledger the profile reads."""
    return L.collapse_history(inputs(spark, data_dir).history)


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed ledger from history; a rerun writes the same rows and keys."""
    ledger = L.ledger_backfill(inputs(spark, data_dir).history)
    return publish_and_read(ledger, f"{run_dir(spark, 'ledger_backfill')}/ledger")


def card_limits(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each card's control limit over the ledger and publish the limits table."""
    limits = P.card_limits(history_ledger(spark, data_dir), rules)
    return publish_and_read(limits, f"{run_dir(spark, 'card_limits')}/card_limits")


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's newest non-fraud ledger row and publish the latest-transaction table."""
    latest = P.latest_transactions(history_ledger(spark, data_dir))
    return publish_and_read(latest, f"{run_dir(spark, 'latest_transactions')}/latest")


def recent_transactions(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each card's ten newest non-fraud ledger rows, ties at the cut kept."""
    return P.recent_transactions(history_ledger(spark, data_dir), rules)


def build_profile(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The card profile computed from the input tables (not published)."""
    t = inputs(spark, data_dir)
    return P.profile_refresh(L.collapse_history(t.history), t.members, t.scores, rules)


def publish_profile(profile: DataFrame, folder: str) -> DataFrame:
    """Report cards with more than one profile row, then publish the profile as a new version.

    The profile (one row per card and member) is kept while both writes read it.
    """
    profile = profile.persist()
    try:
        publish(P.duplicate_cards(profile), f"{folder}/duplicate_cards")
        return publish_and_read(profile, f"{folder}/profile")
    finally:
        profile.unpersist()


def profile_refresh(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild and publish every card's profile from the history ledger."""
    return publish_profile(build_profile(spark, data_dir, rules), run_dir(spark, "profile_refresh"))


def profile_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile as U+0001-delimited text lines into a new text folder version."""
    lines = P.profile_text_lines(build_profile(spark, data_dir))
    path = publish(lines, f"{run_dir(spark, 'profile_text_export')}/profile_text", fmt="text")
    return spark.read.text(path).withColumnRenamed("value", "line")


def profile_duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_cards(build_profile(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    profile = P.profile_refresh(L.collapse_history(t.history), t.members, t.scores)
    return P.profile_coverage(t.history, t.members, t.scores, profile)


def parse_txn_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct history time text with its UTC timestamp and epoch seconds."""
    texts = inputs(spark, data_dir).history.select("transaction_dt").where(F.col("transaction_dt").isNotNull()).distinct()
    ts = parse_day_first("transaction_dt")
    return texts.select("transaction_dt", ts.alias("txn_ts"), epoch_seconds(ts).alias("epoch_s"))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return R.history_quality(t.history, t.members, t.geo)


def key_sum_crc(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sum_key_table(inputs(spark, data_dir).history)


def sum_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sum_key_collisions(inputs(spark, data_dir).history)


def key_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every history row with a random id; the keyed table is written once and read back."""
    keyed = inputs(spark, data_dir).history.select(random_key().alias("unique_id"), *L.HISTORY_COLUMNS)
    return publish_and_read(keyed, f"{run_dir(spark, 'key_uuid')}/keyed_history")


# ---------------------------------------------------------------- messages and rules


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_messages(inputs(spark, data_dir).messages)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(_classified(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw text and first failing check."""
    rejects = rejected_messages(_classified(spark, data_dir))
    return publish_and_read(rejects, f"{run_dir(spark, 'message_rejects')}/quarantine")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reject_reason_counts(rejected_messages(_classified(spark, data_dir)))


def key_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.content_key_table(message_decode(spark, data_dir))


def content_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.content_key_collisions(message_decode(spark, data_dir))


def unknown_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir)
    return R.unknown_postcodes(t.history, valid_messages(classify_messages(t.messages)), t.geo)


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.card_lookup(build_profile(spark, data_dir))


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-output valid messages of cards without a usable profile."""
    unknown = RU.unknown_cards(message_decode(spark, data_dir), _lookup(spark, data_dir))
    return publish_and_read(unknown, f"{run_dir(spark, 'unknown_cards')}/unknown_cards")


def enrich_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = RU.enrich_incoming(message_decode(spark, data_dir), _lookup(spark, data_dir))
    return enriched.select(
        "seq", "card_id", "amount", "postcode", "txn_ts", "card_limit", "score", "anchor_postcode", "anchor_dt", "anchor_ts"
    )


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_messages(classify_messages(inputs(spark, data_dir).messages))
    return RU.enrich_incoming(valid, _lookup(spark, data_dir))


def _fixed_rules(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    places = locations(inputs(spark, data_dir).geo)
    return RU.with_rules(RU.with_distance(_enriched(spark, data_dir), places, rules), rules)


def postcode_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed_rules(spark, data_dir).select("seq", "anchor_postcode", "postcode", "distance_km")


def rule_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("seq", "amount", "card_limit", RU.limit_ok(F.col("amount"), F.col("card_limit")).alias("limit_ok"))


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).select("seq", "score", RU.score_ok(F.col("score")).alias("score_ok"))


def rule_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed_rules(spark, data_dir).select("seq", "elapsed_s", "permitted_km", "distance_km", "speed_ok")


def fixed_profile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.fixed_profile_verdicts(_fixed_rules(spark, data_dir))


def card_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical gap and pace between each card's accepted history rows, to tune the travel allowance."""
    t = inputs(spark, data_dir)
    return P.velocity_profile(L.ledger_backfill(t.history), locations(t.geo))


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes whose visitors show fraud elsewhere within 30 days, against all postcodes."""
    return find_compromise_points(history_ledger(spark, data_dir))


def compact_ledger_log(spark: SparkSession, log_path: str, table_path: str) -> DataFrame:
    """Compact an append-only ledger log into one current row per key, in a new table version.

    The log stays readable where it is until readers switch to the new version.
    """
    return publish_and_read(L.compact_ledger(spark.read.parquet(log_path)), table_path)


# ---------------------------------------------------------------- DuckDB statements
#
# DuckDB statements over views named after the input tables. Each states what
# one job returns, written independently of the Spark plans, so that tests
# can compare the two on the same tables.

DUCKDB_STRICT_TIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S') END"
)

DUCKDB_LEDGER = f"""
ledger AS (
  SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, status FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id, amount, transaction_dt
      ORDER BY status DESC NULLS LAST, member_id DESC NULLS LAST, postcode DESC NULLS LAST, pos_id DESC NULLS LAST) AS rn
    FROM txn_history) WHERE rn = 1),
kept AS (
  SELECT *, {DUCKDB_STRICT_TIME.format(c='transaction_dt')} AS ts FROM ledger WHERE status IS NOT NULL AND status <> 'FRAUD'),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST) AS r FROM kept),
limits AS (
  SELECT card_id, avg(amount) AS average, stddev_pop(amount) AS stddev, avg(amount) + 3 * stddev_pop(amount) AS ucl
  FROM ranked WHERE r <= 10 GROUP BY card_id),
latest AS (
  SELECT card_id, transaction_dt, postcode, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST, amount DESC NULLS LAST,
      postcode DESC NULLS LAST, transaction_dt DESC NULLS LAST) AS rn FROM kept) WHERE rn = 1),
profile AS (
  SELECT m.card_id, m.member_id, m.joindate AS joining_date, m.last_update AS purchase_date, m.country, m.city,
    CAST(trunc(l.amount) AS BIGINT) AS amount, l.postcode, l.transaction_dt AS transaction_date,
    CAST(trunc(round(u.ucl, 6)) AS BIGINT) AS card_limit, s.score
  FROM card_members m JOIN latest l ON m.card_id = l.card_id JOIN limits u ON u.card_id = m.card_id
  JOIN member_scores s ON s.member_id = m.member_id)"""

CARD_LIMITS_SQL = f"WITH {DUCKDB_LEDGER} SELECT card_id, average, stddev, ucl FROM limits"

LATEST_TRANSACTIONS_SQL = f"WITH {DUCKDB_LEDGER} SELECT card_id, transaction_dt, postcode, amount FROM latest"

RECENT_TRANSACTIONS_SQL = (
    f"WITH {DUCKDB_LEDGER} SELECT card_id, amount, transaction_dt, CAST(r AS INTEGER) AS txn_rank FROM ranked WHERE r <= 10"
)

PROFILE_REFRESH_SQL = f"WITH {DUCKDB_LEDGER} SELECT * FROM profile"

PROFILE_TEXT_EXPORT_SQL = f"""WITH {DUCKDB_LEDGER}
SELECT concat_ws(chr(1), {", ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in
    ["card_id", "member_id", "joining_date", "purchase_date", "country", "city", "amount", "postcode",
     "transaction_date", "card_limit", "score"])}) AS line FROM profile"""

PROFILE_DUPLICATE_CARDS_SQL = f"""WITH {DUCKDB_LEDGER}
SELECT card_id, count(*) AS profile_rows, count(DISTINCT member_id) AS distinct_members,
  count(DISTINCT score) AS distinct_scores
FROM profile GROUP BY card_id HAVING count(*) > 1"""

PROFILE_COVERAGE_SQL = f"""WITH {DUCKDB_LEDGER},
cards AS (SELECT card_id FROM card_members UNION SELECT card_id FROM txn_history)
SELECT c.card_id,
  EXISTS (SELECT 1 FROM card_members m WHERE m.card_id = c.card_id) AS in_members,
  EXISTS (SELECT 1 FROM txn_history h WHERE h.card_id = c.card_id AND h.status IS NOT NULL AND h.status <> 'FRAUD')
    AS has_non_fraud,
  EXISTS (SELECT 1 FROM card_members m JOIN member_scores s ON s.member_id = m.member_id
          WHERE m.card_id = c.card_id AND s.score IS NOT NULL) AS has_score,
  (SELECT count(*) FROM profile p WHERE p.card_id = c.card_id) AS profile_rows
FROM cards c"""

PARSE_TXN_TIME_SQL = f"""SELECT transaction_dt, ts AS txn_ts, CAST(epoch(ts) AS BIGINT) AS epoch_s FROM (
  SELECT transaction_dt, {DUCKDB_STRICT_TIME.format(c='transaction_dt')} AS ts
  FROM (SELECT DISTINCT transaction_dt FROM txn_history WHERE transaction_dt IS NOT NULL))"""

HISTORY_QUALITY_SQL = f"""WITH h AS (
  SELECT t.*, {DUCKDB_STRICT_TIME.format(c='t.transaction_dt')} AS ts,
    EXISTS (SELECT 1 FROM card_members m WHERE m.card_id = t.card_id) AS issued,
    EXISTS (SELECT 1 FROM postcode_geo g WHERE g.postcode = t.postcode) AS placed
  FROM txn_history t)
SELECT 'unparseable_date' AS defect, count(*) FILTER (WHERE ts IS NULL) AS "rows" FROM h
UNION ALL SELECT 'null_status', count(*) FILTER (WHERE status IS NULL) FROM h
UNION ALL SELECT 'other_status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('GENUINE', 'FRAUD')) FROM h
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM h
UNION ALL SELECT 'nonpositive_amount', count(*) FILTER (WHERE amount <= 0) FROM h
UNION ALL SELECT 'null_member', count(*) FILTER (WHERE member_id IS NULL) FROM h
UNION ALL SELECT 'unknown_card', count(*) FILTER (WHERE NOT issued) FROM h
UNION ALL SELECT 'unknown_postcode', count(*) FILTER (WHERE postcode IS NULL OR NOT placed) FROM h
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM txn_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_history))"""

SUM_KEY_PAIRS_SQL = "SELECT DISTINCT card_id, amount FROM txn_history"

# Message validation in DuckDB's JSON functions: the same checks in the same
# order, each field's JSON type read once.
_CLASSIFIED_MESSAGES = r"""
WITH m0 AS (SELECT seq, value, coalesce(json_valid(value), false) AS ok FROM txn_messages),
m AS (SELECT seq, value, ok, CASE WHEN ok THEN value ELSE '0' END AS jv FROM m0),
t AS (
  SELECT seq, value, ok AND json_type(jv) = 'OBJECT' AS is_object,
    json_type(jv, '$.card_id') AS t_card,
    json_type(jv, '$.member_id') AS t_member,
    json_type(jv, '$.amount') AS t_amount,
    json_type(jv, '$.postcode') AS t_postcode,
    json_type(jv, '$.pos_id') AS t_pos,
    json_type(jv, '$.transaction_dt') AS t_dt,
    json_extract_string(jv, '$.card_id') AS card_id,
    json_extract_string(jv, '$.member_id') AS member_id,
    json_extract_string(jv, '$.amount') AS amount_text,
    json_extract_string(jv, '$.postcode') AS postcode,
    json_extract_string(jv, '$.pos_id') AS pos_id,
    json_extract_string(jv, '$.transaction_dt') AS transaction_dt
  FROM m),
c AS (
  SELECT *,
    CASE WHEN t_amount = 'VARCHAR' THEN
           CASE WHEN regexp_full_match(amount_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(amount_text) AS DOUBLE) END
         WHEN t_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS txn_ts
  FROM t),
r AS (
  SELECT *,
    CASE WHEN NOT is_object OR list_has_any([t_card, t_member, t_amount, t_postcode, t_pos, t_dt], ['OBJECT', 'ARRAY']) THEN 'bad_json'
         WHEN t_card IS NULL OR t_member IS NULL OR t_amount IS NULL OR t_postcode IS NULL OR t_pos IS NULL OR t_dt IS NULL
           OR 'NULL' IN (t_card, t_member, t_amount, t_postcode, t_pos, t_dt) THEN 'missing_field'
         WHEN NOT regexp_full_match(card_id, '[+-]?[0-9]+') OR TRY_CAST(card_id AS BIGINT) IS NULL THEN 'bad_card'
         WHEN amount IS NULL OR isnan(amount) OR isinf(amount) THEN 'bad_amount'
         WHEN txn_ts IS NULL THEN 'bad_date' END AS reject_reason
  FROM c)"""
MESSAGE_DECODE_SQL = _CLASSIFIED_MESSAGES + " SELECT seq, card_id, member_id, amount, postcode, pos_id, transaction_dt, txn_ts FROM r WHERE reject_reason IS NULL"
MESSAGE_REJECTS_SQL = _CLASSIFIED_MESSAGES + " SELECT seq, value, reject_reason FROM r WHERE reject_reason IS NOT NULL"
REJECT_REASON_COUNTS_SQL = _CLASSIFIED_MESSAGES + (
    " SELECT reject_reason, count(*) AS messages, min(seq) AS first_seq FROM r WHERE reject_reason IS NOT NULL"
    " GROUP BY reject_reason"
)
