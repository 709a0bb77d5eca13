"""Physical-plan properties the jobs rely on at scale."""

from cardwatch.functions.decode import classify_messages, valid_messages
from cardwatch.functions.geo import locations
from cardwatch.operators import ledger as L
from cardwatch.operators import profile as P
from cardwatch.operators import scoring as S
from cardwatch.plans import jobs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_limits_before_the_card_shuffle_and_stays_in_the_jvm(spark, data_root):
    t = jobs.inputs(spark, f"{data_root}/sf0.001")
    plan = plan_of(P.profile_refresh(L.collapse_history(t.history), t.members, t.scores))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan.split("WindowGroupLimit")[-1] or plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_decode_filter_stays_above_the_parse(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/txn_messages.parquet")
    plan = plan_of(valid_messages(classify_messages(msgs)))
    assert plan.count("parseJson") == 1
    assert "Generate" in plan


def test_only_the_fold_runs_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    t = jobs.inputs(spark, d)
    lookup = P.card_lookup(jobs.build_profile(spark, d))
    rows = S.scoring_rows(valid_messages(classify_messages(t.messages)), lookup, locations(t.geo))
    plan = plan_of(S.score_in_order(S.fold_input(rows, locations(t.geo))))
    assert plan.count("MapInPandas") == 1 and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
