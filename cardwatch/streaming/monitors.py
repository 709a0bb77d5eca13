"""Operator views of the message stream: per-batch previews and progress numbers.

Each attempt at a micro-batch is written to a folder of its own, and
``read_monitor`` takes the last one, so a batch that runs again doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.decode import classify_messages, valid_messages
from cardwatch.sources.tables import new_version_name

# monotonically_increasing_id keeps the task's partition in the upper 31 bits
# and the record's position within the task in the lower 33.
_ROW_BITS = 33


def number_in_task(df: DataFrame) -> DataFrame:
    """Add task and txn_no: a running number of each record that restarts in every task."""
    with_id = df.withColumn("_mono", F.monotonically_increasing_id())
    return (
        with_id.withColumn("task", F.shiftright(F.col("_mono"), _ROW_BITS).cast("int"))
        .withColumn("txn_no", F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1)
        .drop("_mono")
    )


def _write_attempt(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{folder}/b={batch_id}/attempt={new_version_name()}")


def read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """A monitor's rows, each micro-batch from the last attempt at it."""
    rows = spark.read.parquet(folder)
    latest = rows.groupBy("b").agg(F.max("attempt").alias("attempt"))
    return rows.join(latest, ["b", "attempt"], "left_semi").drop("b", "attempt")


def preview_writer(out_dir: str, n: int = 10):
    """foreachBatch writer keeping the first ``n`` messages (lowest seq) of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch.orderBy("seq").limit(n), f"{out_dir}/preview", batch_id)

    return write


def numbering_writer(out_dir: str):
    """foreachBatch writer numbering each processed record, that is each valid message, within its task."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(number_in_task(valid_messages(classify_messages(batch)).select("seq")), f"{out_dir}/numbers", batch_id)

    return write


def counting_writer(out_dir: str):
    """foreachBatch writer counting each micro-batch's valid messages, of known and unknown cards."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = classify_messages(batch).agg(F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n"), F.count("*").alias("read"))
        _write_attempt(counted, f"{out_dir}/batch_counts", batch_id)

    return write


def start_monitor(source: DataFrame, writer, checkpoint: str, available_now: bool = False,
                  trigger_seconds: float = 1.0) -> StreamingQuery:
    w = source.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()
