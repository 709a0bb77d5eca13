import datetime as dt

from pyspark.sql import functions as F

from cardwatch.functions.timeparse import day_first_date, epoch_seconds, parse_day_first


def test_strict_day_first(spark):
    texts = [
        ("01-02-2024 12:30:00", 1706790600),
        ("31-01-2024 23:59:59", 1706745599),
        ("29-02-2024 00:00:00", 1709164800),
        ("31-02-2024 10:00:00", None),
        ("1-02-2024 12:30:00", None),
        ("01-02-2024 24:00:00", None),
        ("01-02-2024 12:30:60", None),
        ("01-02-2024 07:59:58 PM", None),
        ("2024-02-01 12:30:00", None),
        (" 01-02-2024 12:30:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(texts, "s string, want long")
    got = df.select("s", "want", epoch_seconds(parse_day_first("s")).alias("e"), day_first_date("s").alias("d")).collect()
    for r in got:
        assert r.e == r.want, r.s
        if r.want is not None:
            assert r.d == dt.datetime.fromtimestamp(r.want, dt.timezone.utc).date()
        else:
            assert r.d is None


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        e = spark.range(1).select(epoch_seconds(parse_day_first(F.lit("01-02-2024 12:30:00")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert e == 1706790600


def test_newer_date_sorts_after(spark):
    df = spark.createDataFrame([("01-02-2024 00:00:00",), ("31-01-2024 00:00:00",)], "s string")
    first = df.orderBy(parse_day_first("s").desc()).first().s
    assert first == "01-02-2024 00:00:00"
