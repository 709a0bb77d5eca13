"""Laws that tie the replay's outputs together, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import reports as R
from cardwatch.plans import jobs
from cardwatch.plans.replay import refresh_and_resume, run_batch_replay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, run_batch_replay(spark, d)


def test_every_message_once(spark, replayed):
    d, job = replayed
    total = spark.read.parquet(f"{d}/txn_messages.parquet").count()
    assert job.scored.count() + job.unknown.count() + job.rejects.count() == total
    assert job.scored.select("seq").distinct().count() == job.scored.count()


def test_reports_add_up(spark, replayed):
    d, job = replayed
    valid = job.scored.count() + job.unknown.count()
    daily = R.daily_verdict_counts(job.scored, job.unknown)
    sums = daily.agg(F.sum("genuine"), F.sum("fraud"), F.sum("unknown")).first()
    assert sum(sums) == valid
    rules = {r.rule: r for r in R.rule_failure_counts(job.scored).collect()}
    fraud = job.scored.where("status = 'FRAUD'").count()
    assert rules["limit"].failures >= rules["limit"].sole_failures
    assert sum(r.sole_failures for r in rules.values()) <= fraud <= sum(r.failures for r in rules.values())
    feed = R.verdict_feed(job.scored, job.unknown)
    assert feed.count() == valid
    assert feed.where("status = 'FRAUD' AND (card_limit IS NOT NULL OR score IS NOT NULL)").count() == 0


def test_repeat_of_genuine_is_fraud(spark, replayed):
    _, job = replayed
    report = R.late_duplicate_report(job.scored)
    firsts = job.scored.select(F.col("seq").alias("first_seq"), F.col("status").alias("first_status"))
    joined = report.where("is_repeat").join(firsts, "first_seq")
    assert joined.where("first_status = 'GENUINE' AND status = 'GENUINE'").count() == 0


def test_anchor_moves_only_on_genuine(spark, replayed):
    _, job = replayed
    summary = {r.card_id: r for r in R.card_verdict_summary(job.scored, job.profile).collect()}
    for r in job.anchors.collect():
        assert summary[r.card_id].last_genuine_seq == r.anchor_seq
        assert summary[r.card_id].anchor_dt == r.anchor_dt
    advanced = {r.card_id: r for r in job.advanced_profile.collect()}
    before = {r.card_id: r for r in job.profile.collect()}
    assert set(advanced) == set(before)
    for card, r in advanced.items():
        assert (r.amount, r.card_limit, r.score) == (before[card].amount, before[card].card_limit, before[card].score)


def test_sliced_replay_equals_full(spark, replayed):
    d, job = replayed
    sliced = run_batch_replay(spark, d, slices=3).scored
    a = {r.seq: (r.status, r.elapsed_s, r.speed_ok) for r in job.scored.collect()}
    b = {r.seq: (r.status, r.elapsed_s, r.speed_ok) for r in sliced.collect()}
    assert a == b


def test_refresh_and_resume_first_phase_matches_replay(spark, replayed):
    d, job = replayed
    lo, hi = spark.read.parquet(f"{d}/txn_messages.parquet").agg(F.min("seq"), F.max("seq")).first()
    cut = (lo + hi) // 2
    resumed = {r.seq: r.status for r in refresh_and_resume(spark, d, cut).collect()}
    full = {r.seq: r.status for r in job.scored.where(F.col("seq") < cut).collect()}
    assert all(resumed[s] == st for s, st in full.items())
    assert jobs.profile_duplicate_cards(spark, d).count() == job.profile.groupBy("card_id").count().where("count > 1").count()


def test_hot_cards_split_into_chunks_give_exact_verdicts(spark, replayed):
    d, job = replayed
    split = run_batch_replay(spark, d, chunk_rows=15)
    a = {r.seq: (r.status, r.elapsed_s, r.speed_ok) for r in job.scored.collect()}
    b = {r.seq: (r.status, r.elapsed_s, r.speed_ok) for r in split.scored.collect()}
    assert a == b
    assert {r.card_id: r.anchor_seq for r in split.anchors.collect()} == {r.card_id: r.anchor_seq for r in job.anchors.collect()}
