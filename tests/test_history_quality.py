"""Defect counts of a history dump."""

from cardwatch.operators.reports import history_quality


def test_rows_of_a_busy_card_take_part_in_no_join(spark):
    # Made-up rows: 300 of one issued card at one place, and two of an unknown card, one of them without a place.
    busy = [("1", "m", float(i), "A", i, "01-01-2024 00:00:10", "GENUINE") for i in range(300)]
    rows = busy + [("2", "m", 1.0, "B", 1, "01-01-2024 00:00:10", "GENUINE"), ("2", "m", 1.0, None, 1, "01-01-2024 00:00:10", "GENUINE")]
    history = spark.createDataFrame(rows, "card_id string, member_id string, amount double, postcode string, pos_id long, transaction_dt string, status string")
    members = spark.createDataFrame([("1", "m"), ("1", "n")], "card_id string, member_id string")
    places = spark.createDataFrame([("A", 1.0, 2.0), ("A", 1.0, 2.0)], "postcode string, lat double, lon double")
    quality = history_quality(history, members, places)
    counts = {r.defect: r["rows"] for r in quality.collect()}
    assert {k: n for k, n in counts.items() if n} == {"nonpositive_amount": 1, "unknown_card": 2, "unknown_postcode": 2}
    plan = quality._jdf.queryExecution().optimizedPlan()
    below = [plan]
    while below:
        node = below.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join" and "LeftAnti" in node.toString().splitlines()[0]:
            assert children[0].nodeName() == "Aggregate"
        assert not (node.nodeName() == "Join" and "LeftOuter" in node.toString().splitlines()[0])
        below += children
