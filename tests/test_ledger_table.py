"""A ledger in buckets: merges append, old files stay, and only arriving rows are shuffled. All rows are made up."""

from pathlib import Path
from types import SimpleNamespace

from cardwatch.operators import ledger as L
from cardwatch.plans.replay import ReplayJob

HISTORY = "card_id string, member_id string, amount double, postcode string, pos_id long, transaction_dt string, status string"
SCORED = "seq long, card_id string, member_id string, amount double, postcode string, pos_id string, transaction_dt string, status string"


def contents(rows):
    return sorted((tuple(r[c] for c in L.LOG_COLUMNS) for r in rows.collect()), key=str)


def files(folder):
    return {f: (f.stat().st_mtime_ns, f.stat().st_size) for f in Path(folder).glob("*.parquet")}


def runs(spark):
    history = [("c", "m", float(i), "1", i, f"t{i % 7}", "GENUINE") for i in range(200)] + [("c", None, None, None, None, None, None)]
    yield L.history_ledger_rows(L.ledger_backfill(spark.createDataFrame(history, HISTORY)))
    # The second run repeats the first, as a job that was run again; the third overlaps it.
    for first, last in ((0, 300), (0, 300), (250, 400)):
        yield L.scored_ledger_rows(spark.createDataFrame(
            [(i, "c" if i % 3 else "d", "m", float(i // 2), "1", "7", f"t{i // 2 % 7}", "FRAUD" if i % 5 else "GENUINE") for i in range(first, last)], SCORED))


def test_buckets_stay_small_enough_to_sort_in_memory(spark, data_root):
    job = ReplayJob(spark, f"{data_root}/sf0.001")
    job.tables = SimpleNamespace(history=spark.range(7_000_000), messages=spark.range(1_100_000))
    assert 8_100_000 / job.ledger_table.buckets <= 250_000
