"""The keyed transaction ledger: backfill, upsert and compaction.

A transaction is identified by its key (card_id, amount, transaction_dt text),
null equal to null. The ledger holds one row per key. History rows enter by
backfill; scored stream rows are appended later and the first write of a key
wins, so a redelivered message never overwrites the verdict stored first.

All three operations shuffle on the full transaction key, never on the card
alone, so a card that carries a large share of all rows does not become one
hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["card_id", "amount", "transaction_dt"]
HISTORY_COLUMNS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status"]
LEDGER_COLUMNS = ["unique_id"] + HISTORY_COLUMNS
LOG_COLUMNS = LEDGER_COLUMNS + ["source", "seq"]


def _field(c: Column) -> Column:
    # Length-prefixed text of one key field, "-" for null, so that the joined
    # text is different for different keys.
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def text_key(*cols: str) -> Column:
    """Stable text key of the given columns: SHA-256 hex of their encoded values."""
    return F.sha2(F.concat_ws("|", *[_field(F.col(c)) for c in cols]), 256)


def collapse_history(history: DataFrame) -> DataFrame:
    """One row per transaction key.

    When rows of a key differ, the kept one is greatest by status, then
    member_id, then postcode, then pos_id, nulls lowest and text by code point.
    Nothing is cleaned: odd statuses, case, white space and bad dates stay.
    """
    kept = F.max(history_order()).alias("kept")
    return history.groupBy(*KEY).agg(kept).select(
        "card_id",
        F.col("kept.member_id").alias("member_id"),
        "amount",
        F.col("kept.postcode").alias("postcode"),
        F.col("kept.pos_id").alias("pos_id"),
        "transaction_dt",
        F.col("kept.status").alias("status"),
    )


def ledger_backfill(history: DataFrame, buckets: int | None = None) -> DataFrame:
    """The keyed ledger built from history: one row per key plus its unique_id.

    unique_id is the text key of (card_id, amount, transaction_dt), distinct
    per ledger row and identical on every rerun. Among rows of one key the same
    row is kept as by :func:`collapse_history`. ``buckets`` gives the rows in that
    many partitions by unique_id, as a ledger table with as many buckets stores them.
    """
    # A negative zero is the same amount as zero, but not the same text.
    rows = history.select(*HISTORY_COLUMNS).withColumn("amount", F.col("amount") + F.lit(0.0))
    kept = F.max_by(F.struct(*HISTORY_COLUMNS), history_order()).alias("r")
    return deal(rows, buckets).groupBy("unique_id").agg(kept).select("unique_id", "r.*")


def deal(rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rows partitioned by their unique_id, which is made anew.

    The id is long and does not compress, so it is left out of the shuffle.
    """
    by = [text_key(*KEY)] if buckets is None else [buckets, text_key(*KEY)]
    return rows.drop("unique_id").repartition(*by).withColumn("unique_id", text_key(*KEY))


def history_order() -> Column:
    """What decides between history rows of one key: the greatest is kept, see :func:`collapse_history`."""
    return F.struct("status", "member_id", "postcode", "pos_id")


def scored_ledger_rows(scored: DataFrame, run: Column | None = None) -> DataFrame:
    """Scored stream rows in ledger layout, with source 'stream' and their seq, and the write order ``run`` if given."""
    return scored.select(
        text_key(*KEY).alias("unique_id"),
        "card_id",
        "member_id",
        "amount",
        "postcode",
        F.col("pos_id").try_cast("long").alias("pos_id"),
        "transaction_dt",
        "status",
        F.lit("stream").alias("source"),
        F.col("seq").cast("long").alias("seq"),
        *([] if run is None else [run.alias("run")]),
    )


def history_ledger_rows(backfill: DataFrame) -> DataFrame:
    """Backfilled rows in the log layout: source 'history' and no seq."""
    return backfill.select(*LEDGER_COLUMNS, F.lit("history").alias("source"), F.lit(None).cast("long").alias("seq"))


def upsert_ledger(backfill: DataFrame, scored: DataFrame) -> DataFrame:
    """Backfilled ledger plus the first-written scored row of every new key.

    Existing rows are never replaced. Among scored rows of one key the smallest
    seq wins. Only the key columns of the backfill are shuffled for the
    anti-join; the backfill rows themselves pass through unshuffled.
    """
    stream = scored_ledger_rows(scored)
    first = stream.groupBy(*KEY).agg(F.min_by(F.struct(*LOG_COLUMNS), F.col("seq")).alias("r")).select("r.*")
    new = first.join(backfill.select(*KEY), on=KEY, how="left_anti")
    return history_ledger_rows(backfill).unionByName(new)


def compact_ledger(log: DataFrame) -> DataFrame:
    """One current row per key from an append-only ledger log: the earliest written.

    The log carries its write order in ``run`` (the order runs were written in,
    the backfill first) and ``seq``; rows of one run are ordered by seq, nulls
    first. Rows written twice by a retried batch are identical, so they
    resolve to the same row.
    """
    order = F.struct(F.col("run"), F.coalesce(F.col("seq"), F.lit(-(2**63))))
    columns = [c for c in LOG_COLUMNS if c != "unique_id"]
    return deal(log).groupBy("unique_id").agg(F.min_by(F.struct(*columns), order).alias("r")).select("unique_id", "r.*")
