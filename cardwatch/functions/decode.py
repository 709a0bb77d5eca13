"""Decoding and validating JSON transaction messages.

Each message is parsed once into a VARIANT, which keeps every field's JSON
type, so that a number, a string, a null, an object and a missing field are
told apart exactly and without a Python UDF. A message is valid when it is a
JSON object whose six fields are present, not null and scalar, whose card is
an optionally signed 64-bit integer, whose amount is a finite decimal number
(JSON number, or text holding one with surrounding white space allowed), and
whose time is strict ``dd-MM-yyyy HH:mm:ss``. Other fields are ignored.

An invalid message gets exactly one reason, the first failing check in the
order bad_json, missing_field, bad_card, bad_amount, bad_date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import parse_day_first

FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]

# Text forms accepted as an amount: an optionally signed decimal number with an
# optional exponent, white space around it allowed.
AMOUNT_TEXT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
CARD_PATTERN = r"^[+-]?[0-9]+\z"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Nesting depth up to which a number's literal is found in a message; below it, the number stays as parsed.
NESTING = 16


def _number_literal(field: str) -> str:
    """Pattern of the number after a field's name in the outer object; strings and inner structures are passed as a whole."""
    inner = _STRING
    for _ in range(NESTING):
        inner = rf'{_STRING}|[{{\[](?:[^"{{}}\[\]]++|{inner})*+[}}\]]'
    return rf'^\s*\{{(?:[^"{{}}\[\]]++|{inner})*"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'


# The variant parser refuses an object that repeats any name. This one looks at the six fields alone.
PARSED = ("coalesce(try_parse_json(concat('[', value, ']')), to_variant_object(from_json(concat('[', value, ']'), "
          f"'array<struct<{', '.join(f'{field}: variant' for field in FIELDS)}>>')))")

REJECT_REASONS = ["bad_json", "missing_field", "bad_card", "bad_amount", "bad_date"]


def _type_of(field: str) -> Column:
    # JSON type name of a field: None when absent, 'VOID' when null,
    # 'OBJECT<...>' or 'ARRAY<...>' for structures, a scalar type otherwise.
    return F.expr(f"schema_of_variant(variant_get(_v, '$[0].{field}'))")


def _text_of(field: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$[0].{field}', 'string')")


def _as_sent(field: str) -> Column:
    """Text of a field exactly as sent.

    A parsed number forgets trailing zeros, the sign of -0 and digits beyond 38,
    so the literal of such a number is taken from the message itself.
    """
    kind, literal = F.col(f"_t_{field}"), F.regexp_extract("value", _number_literal(field), 1)
    altered = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT") | ((kind == "BIGINT") & (F.col(field) == "0"))
    return F.when(altered, F.coalesce(F.nullif(literal, F.lit("")), field)).otherwise(F.col(field))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded fields and ``reject_reason`` (null for a valid message).

    Keeps seq and value; adds card_id, member_id, amount (double), postcode,
    pos_id, transaction_dt (text exactly as sent), txn_ts and reject_reason.

    Each stage reads the columns the stage before it produced, so the message
    is parsed once and every field is looked up once per message.
    """
    parsed = messages.select("seq", "value", F.expr(PARSED).alias("_v"))
    looked_up = F.struct(
        F.col("seq"),
        F.col("value"),
        F.expr("schema_of_variant(variant_get(_v, '$[0]')) like 'OBJECT%' and variant_get(_v, '$[1]') is null").alias("_is_object"),
        *[_type_of(f).alias(f"_t_{f}") for f in FIELDS],
        *[_text_of(f).alias(f) for f in FIELDS],
        F.expr("try_variant_get(_v, '$[0].amount', 'double')").alias("_amount_number"),
    )
    # One row out per message. The generator is a boundary the optimizer does
    # not push filters through, so a later filter on the validity result runs
    # on these columns instead of inlining the parse once per field use.
    fields = parsed.select(F.inline(F.array(looked_up)))
    fields = fields.withColumns({f: _as_sent(f) for f in FIELDS if f != "amount"})

    structural = F.lit(False)
    missing = F.lit(False)
    for f in FIELDS:
        t = F.col(f"_t_{f}")
        structural = structural | F.coalesce(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False))
        missing = missing | t.isNull() | (t == F.lit("VOID"))
    # The message is parsed as a list's only element, so nothing may follow the object.
    is_object = F.coalesce("_is_object", F.lit(False))
    amount_text = F.col("amount")
    amount_from_text = F.when(
        amount_text.rlike(AMOUNT_TEXT_PATTERN), F.regexp_replace(amount_text, r"\s", "").try_cast("double")
    )
    amount = (
        F.when(F.col("_t_amount") == F.lit("STRING"), amount_from_text)
        .when(F.col("_t_amount") == F.lit("BOOLEAN"), F.lit(None).cast("double"))
        .otherwise(F.col("_amount_number"))
    )
    checked = fields.select(
        "*",
        (~is_object | structural).alias("_bad_json"),
        missing.alias("_missing"),
        (F.col("card_id").rlike(CARD_PATTERN) & F.col("card_id").try_cast("long").isNotNull()).alias("_card_ok"),
        amount.alias("_amount"),
        parse_day_first("transaction_dt").alias("txn_ts"),
    )
    reason = (
        F.when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(~F.col("_card_ok"), F.lit("bad_card"))
        .when(~_finite(F.col("_amount")), F.lit("bad_amount"))
        .when(F.col("txn_ts").isNull(), F.lit("bad_date"))
    )
    judged = checked.withColumn("amount", F.col("_amount")).withColumn("reject_reason", reason)
    # The same boundary again: what is read from here on, by a filter too, has been computed once.
    return judged.select(F.inline(F.array(F.struct("seq", "value", *FIELDS, "txn_ts", "reject_reason"))))


def valid_messages(classified: DataFrame) -> DataFrame:
    """Decoded fields of the messages that pass validation."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "seq", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "txn_ts"
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Raw text and reason of the messages that fail validation."""
    return classified.where(F.col("reject_reason").isNotNull()).select("seq", "value", "reject_reason")
