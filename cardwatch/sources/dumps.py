"""CSV dumps of history, card members and member scores.

Schemas are declared, never inferred. Fields that do not convert to their
declared type become null; empty fields are null. Text is kept exactly as
written: no trimming, case change or normalisation, and identifiers stay
text so that leading zeros survive. Loading publishes a new version of the
target table and leaves the dump where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from cardwatch.sources.tables import publish_and_read

HISTORY_SCHEMA = StructType(
    [
        StructField("card_id", StringType()),
        StructField("member_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("postcode", StringType()),
        StructField("pos_id", LongType()),
        StructField("transaction_dt", StringType()),
        StructField("status", StringType()),
    ]
)

MEMBERS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["card_id", "member_id", "joindate", "last_update", "country", "city"]]
)

SCORES_SCHEMA = StructType([StructField("member_id", StringType()), StructField("score", IntegerType())])


def _csv(spark: SparkSession, path: str, schema: StructType, header: bool) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History dump: comma-separated with one header line per file."""
    return _csv(spark, path, HISTORY_SCHEMA, header=True)


def read_members_csv(spark: SparkSession, path: str) -> DataFrame:
    """Card-member dump: quoted fields, no header; commas inside quotes stay in the field."""
    return _csv(spark, path, MEMBERS_SCHEMA, header=False)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Member-score dump: quoted fields, no header."""
    return _csv(spark, path, SCORES_SCHEMA, header=False)


def load_history(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Replace the history table's rows with the dump's, as a new table version."""
    return publish_and_read(read_history_csv(spark, csv_path), table_path)


def load_members(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    return publish_and_read(read_members_csv(spark, csv_path), table_path)


def load_scores(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    return publish_and_read(read_scores_csv(spark, csv_path), table_path)
