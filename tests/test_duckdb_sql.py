import math

import duckdb
import pytest

from cardwatch.plans import backtest, jobs

TABLES = ["txn_history", "txn_messages", "card_members", "member_scores", "postcode_geo"]

CASES = [
    ("card_limits", jobs.CARD_LIMITS_SQL, jobs.card_limits),
    ("latest_transactions", jobs.LATEST_TRANSACTIONS_SQL, jobs.latest_transactions),
    ("recent_transactions", jobs.RECENT_TRANSACTIONS_SQL, jobs.recent_transactions),
    ("profile_refresh", jobs.PROFILE_REFRESH_SQL, jobs.profile_refresh),
    ("profile_text_export", jobs.PROFILE_TEXT_EXPORT_SQL, jobs.profile_text_export),
    ("profile_duplicate_cards", jobs.PROFILE_DUPLICATE_CARDS_SQL, jobs.profile_duplicate_cards),
    ("profile_coverage", jobs.PROFILE_COVERAGE_SQL, jobs.profile_coverage),
    ("parse_txn_time", jobs.PARSE_TXN_TIME_SQL, jobs.parse_txn_time),
    ("history_quality", jobs.HISTORY_QUALITY_SQL, jobs.history_quality),
    ("message_decode", jobs.MESSAGE_DECODE_SQL, jobs.message_decode),
    ("message_rejects", jobs.MESSAGE_REJECTS_SQL, jobs.message_rejects),
    ("reject_reason_counts", jobs.REJECT_REASON_COUNTS_SQL, jobs.reject_reason_counts),
    ("history_backtest", backtest.HISTORY_BACKTEST_SQL, backtest.history_backtest),
    ("rule_tuning", backtest.RULE_TUNING_SQL, backtest.rule_tuning),
]


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, 6)
            if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{sf}/{t}.parquet')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, duck, data_root, sf, name, sql, job):
    want = duck[sf].execute(sql).fetchall()
    df = job(spark, f"{data_root}/{sf}")
    got = [tuple(r) for r in df.collect()]
    assert len(df.columns) == len(duck[sf].execute(sql).description)
    a, b = normalise(got), normalise(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-6), (name, x, y)
            else:
                assert u == v, (name, x, y)
