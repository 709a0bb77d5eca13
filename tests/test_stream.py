"""The scoring stream over a folder of message files equals the batch replay."""

import statistics
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from cardwatch.plans.jobs import build_profile, inputs
from cardwatch.streaming import monitors

from plain_scoring import decode, epoch

STATE = {"state_partitions": 2, "buckets": 4}


def land(messages, folder, bounds):
    for lo, hi in bounds:
        part = messages.where((F.col("seq") >= lo) & (F.col("seq") < hi))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def limit_by_hand(ledger):
    """Control limit from all of a card's ledger rows, (epoch, amount, status)."""
    kept = [(t, amount) for t, amount, status in ledger if status not in (None, "FRAUD")]
    newer = {t: sum(1 for u, _ in kept if u is not None and (t is None or u > t)) for t, _ in kept}
    amounts = [amount for t, amount in kept if newer[t] < 10 and amount is not None]
    if not amounts:
        return None
    ucl = statistics.fmean(amounts) + 3 * statistics.pstdev(amounts)
    return int(Decimal(repr(ucl)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def test_numbering_restarts_per_task(spark):
    df = spark.range(0, 100, numPartitions=4).withColumnRenamed("id", "seq")
    rows = monitors.number_in_task(df).collect()
    by_task = {}
    for r in rows:
        by_task.setdefault(r.task, []).append(r.txn_no)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_task.values())
    assert sum(len(v) for v in by_task.values()) == 100
