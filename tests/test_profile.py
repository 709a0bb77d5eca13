import pytest

from cardwatch.operators import profile as P

HIST = "card_id string, member_id string, amount double, postcode string, pos_id long, transaction_dt string, status string"


def ledger(spark, rows):
    return spark.createDataFrame(rows, HIST)


def t(i):
    return f"{i:02d}-01-2024 10:00:00"


def limit_of(spark, rows):
    got = P.card_limits(ledger(spark, rows)).collect()
    return {r.card_id: r for r in got}


def test_population_form_and_one_row(spark):
    rows = [("a", "m", 100.0, "1", 1, t(1), "GENUINE"), ("a", "m", 200.0, "1", 1, t(2), "GENUINE"),
            ("b", "m", 100.0, "1", 1, t(1), "GENUINE")]
    got = limit_of(spark, rows)
    assert (got["a"].average, got["a"].stddev, got["a"].ucl) == (150.0, 50.0, 300.0)
    assert (got["b"].average, got["b"].stddev, got["b"].ucl) == (100.0, 0.0, 100.0)


def test_eleventh_row_ignored_and_rank_ties_kept(spark):
    rows = [("a", "m", 9000.0, "1", 1, t(1), "GENUINE"), ("a", "m", 200.0, "1", 1, t(2), "GENUINE")]
    rows += [("a", "m", 100.0, "1", i, t(3 + i), "GENUINE") for i in range(9)]
    got = limit_of(spark, rows)["a"]
    assert got.average == pytest.approx(110.0) and got.ucl == pytest.approx(200.0)
    tie = [("c", "m", 100.0, "1", i, t(10 + i), "GENUINE") for i in range(9)]
    tie += [("c", "m", 200.0, "1", 1, t(2), "GENUINE"), ("c", "m", 201.0, "1", 1, t(2), "GENUINE")]
    tie += [("c", "m", 5000.0, "1", 1, t(1), "GENUINE")]
    ranked = P.recent_transactions(ledger(spark, tie)).collect()
    assert len(ranked) == 11 and max(r.txn_rank for r in ranked) == 10


def test_status_filter_and_only_fraud(spark):
    rows = [("a", "m", 9000.0, "1", 1, t(1), "FRAUD"), ("a", "m", 9000.0, "1", 1, t(2), None),
            ("a", "m", 100.0, "1", 1, t(3), "fraud"), ("a", "m", 200.0, "1", 1, t(4), "GENUINE"),
            ("z", "m", 100.0, "1", 1, t(1), "FRAUD")]
    got = limit_of(spark, rows)
    assert got["a"].ucl == 300.0 and "z" not in got


def test_truncated_limit(spark):
    rows = [("a", "m", 100.0, "1", 1, t(3), "GENUINE"), ("a", "m", 200.0, "1", 1, t(2), "GENUINE"),
            ("a", "m", 400.0, "1", 1, t(1), "GENUINE")]
    members = spark.createDataFrame([("a", "m", "j", "u", "X", "Y")], "card_id string, member_id string, joindate string, last_update string, country string, city string")
    scores = spark.createDataFrame([("m", 500)], "member_id string, score int")
    prof = P.profile_refresh(ledger(spark, rows), members, scores).first()
    assert prof.card_limit == 607 and prof.amount == 100 and prof.transaction_date == t(3)


def test_latest_tie_breaks_and_unparseable_oldest(spark):
    rows = [("a", "m", 10.0, "2", 1, t(5), "GENUINE"), ("a", "m", 20.0, "1", 1, t(5), "GENUINE"),
            ("a", "m", 99.0, "9", 1, "2024-01-31 10:00:00", "GENUINE"),
            ("b", "m", 10.0, "1", 1, t(5), "GENUINE"), ("b", "m", 10.0, "2", 1, t(5), "GENUINE"),
            ("b", "m", None, "3", 1, t(5), "GENUINE"), ("c", "m", 5.0, "1", 1, "bad", "")]
    got = {r.card_id: r for r in P.latest_transactions(ledger(spark, rows)).collect()}
    assert got["a"].amount == 20.0
    assert got["b"].postcode == "2"
    assert got["c"].transaction_dt == "bad"


def test_profile_join_multiplies_and_text_export(spark):
    rows = [("a", "m1", 100.0, "01234", 1, t(1), "GENUINE"), ("b", "m1", 50.0, None, 1, t(1), "GENUINE")]
    members = spark.createDataFrame(
        [("a", "m1", "j", "u", "X", "Washington, DC"), ("b", "m1", "j", "u", None, "C"), ("b", "m1", "j", "u", None, "C")],
        "card_id string, member_id string, joindate string, last_update string, country string, city string")
    scores = spark.createDataFrame([("m1", 300)], "member_id string, score int")
    prof = P.profile_refresh(ledger(spark, rows), members, scores)
    assert prof.count() == 3
    dup = P.duplicate_cards(prof).collect()
    assert [(r.card_id, r.profile_rows, r.distinct_members, r.distinct_scores) for r in dup] == [("b", 2, 1, 1)]
    lines = sorted(r.line for r in P.profile_text_lines(prof).collect())
    assert lines[0] == "\x01".join(["a", "m1", "j", "u", "X", "Washington, DC", "100", "01234", t(1), "100", "300"])
    assert lines[1].split("\x01")[4] == "\\N" and lines[1].split("\x01")[7] == "\\N"
