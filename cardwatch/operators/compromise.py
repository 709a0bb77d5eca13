"""Places where cards were probably copied: fraud follows elsewhere soon after visits there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from cardwatch.config import FRAUD
from cardwatch.functions.timeparse import epoch_seconds, parse_day_first

FOLLOW_SECONDS = 30 * 86_400


def compromise_points(ledger: DataFrame, within_seconds: int = FOLLOW_SECONDS) -> DataFrame:
    """Per postcode with a visit: its cards, those followed by fraud elsewhere, and the lift over all postcodes.

    A visit is a ledger row that is neither fraud nor unlabelled. It is followed
    when the same card has fraud at another postcode later, but at most
    ``within_seconds`` later. Rows without a postcode or a valid time are left out.

    No visit is paired with the frauds of its card. Time is cut into blocks of
    ``within_seconds``, so that what can follow a visit lies in the rest of its
    block and in the next block up to the visit's own place there. In each of the
    two stretches the smallest and the largest postcode with fraud tell whether one
    is elsewhere. Both grow row by row, and a busy card is spread over its blocks.
    """
    rows = ledger.withColumn("at", epoch_seconds(parse_day_first("transaction_dt"))).where("at is not null and postcode is not null and status is not null")
    fraud = F.col("status") == FRAUD
    seen = rows.select("card_id", "postcode", fraud.alias("fraud"), F.explode(
        F.when(fraud, F.array("at")).otherwise(F.array("at", F.col("at") + within_seconds))).alias("moment"), "at")
    blocks = seen.withColumn("block", F.floor(F.col("moment") / within_seconds))
    block = Window.partitionBy("card_id", "block")
    rest = block.orderBy(F.col("moment").desc()).rangeBetween(Window.unboundedPreceding, -1)
    start = block.orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.when(F.col("fraud"), F.col("postcode"))

    def elsewhere(stretch: WindowSpec) -> Column:
        return (F.min(place).over(stretch) != F.col("postcode")) | (F.max(place).over(stretch) != F.col("postcode"))

    followed = F.when(F.col("moment") == F.col("at"), elsewhere(rest)).otherwise(elsewhere(start))
    judged = blocks.select("card_id", "postcode", "fraud", F.coalesce(followed, F.lit(False)).alias("followed")).where("not fraud")
    by_card = judged.groupBy("postcode", "card_id").agg(F.max("followed").alias("followed"))
    places = by_card.groupBy("postcode").agg(F.count("*").alias("cards"), F.count_if("followed").alias("followed_cards"))
    total = places.agg(F.sum("followed_cards").alias("f"), F.sum("cards").alias("c"))
    share = F.col("followed_cards") / F.col("cards")
    return places.crossJoin(F.broadcast(total)).select("postcode", "cards", "followed_cards", F.when(F.col("f") > 0, share / (F.col("f") / F.col("c"))).alias("lift"))
