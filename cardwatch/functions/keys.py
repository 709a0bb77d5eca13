"""Row keys for the ledger.

Three historical keys are kept selectable next to the default text key of
:mod:`cardwatch.operators.ledger`:

- sum key: CRC-32 of the numeric sum of card number and amount, written as a
  double. Different transactions collide (card 101 with 250 and card 102 with
  249 both hash '351.0').
- random key: a version-4 UUID without dashes per row; keeps every row but
  differs between runs, so a keyed table must be written once and reused.
- content key: CRC-32 of card number, amount and epoch milliseconds written
  together as text, so that a redelivered message gets the same key.

Doubles are written the way the JVM prints them: the shortest digits that read
back to the same value, plain with at least one fractional digit when
1e-3 <= |x| < 1e7 and as d.dddEn otherwise. Spark's cast of a double to text
prints exactly that form, so all three keys stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import epoch_millis


def double_text(x: Column) -> Column:
    """A double written in the JVM's text form ('351.0', '1.0E7', '4.100000000936101E15')."""
    return x.cast("double").cast("string")


def crc32_text(text: Column) -> Column:
    """Unsigned CRC-32 (IEEE 802.3) of the UTF-8 bytes of a text."""
    return F.crc32(text.cast("binary"))


def sum_crc_key(card_id: Column, amount: Column) -> Column:
    """CRC-32 of (card_id read as a double + amount); null when either side is not a number."""
    total = card_id.try_cast("double") + amount
    return crc32_text(double_text(total))


def content_crc_key(card_id: Column, amount: Column, txn_ts: Column) -> Column:
    """CRC-32 of card_id as a 64-bit integer, amount as a double and epoch ms, joined without separator."""
    text = F.concat(card_id.try_cast("long").cast("string"), double_text(amount), epoch_millis(txn_ts).cast("string"))
    return crc32_text(text)


def random_key() -> Column:
    """32 lowercase hex characters of a random UUID."""
    return F.regexp_replace(F.expr("uuid()"), "-", "")
