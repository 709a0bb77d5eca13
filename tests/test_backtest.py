"""Past transactions against the rows before them. All rows are made up."""

from cardwatch.operators.backtest import judged_history


def test_only_sums_and_amounts_of_earlier_seconds_are_joined(spark):
    # Two rows on one day, one on the next, and again two on the day after.
    times = ["01-01-2024 00:00:10", "01-01-2024 00:00:20", "02-01-2024 00:00:00", "03-01-2024 00:00:00", "03-01-2024 00:00:40"]
    rows = [("1", "m", 10.0 * (i + 1), "AB"[i % 2], i, at, "GENUINE") for i, at in enumerate(times)]
    history = spark.createDataFrame(rows, "card_id string, member_id string, amount double, postcode string, pos_id long, transaction_dt string, status string")
    members = spark.createDataFrame([("1", "m")], "card_id string, member_id string")
    scores = spark.createDataFrame([("m", 300)], "member_id string, score int")
    places = spark.createDataFrame([("A", 1.0, 2.0), ("B", 1.0, 2.0)], "postcode string, lat double, lon double")
    judged = judged_history(history, members, scores, places)
    found = sorted((r.transaction_dt, round(r.average, 6), r.elapsed_s) for r in judged.collect())
    assert found == list(zip(times[1:], [10.0, 15.0, 20.0, 25.0], [10, 86_380, 86_400, 40]))

    below, sides = [judged._jdf.queryExecution().optimizedPlan()], []
    while below:
        node = below.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            sides += [child.schema().simpleString() for child in children]
        below += children
    lists = [side for side in sides if "array<struct<" in side]
    assert lists and not any("array<struct<at:" in side for side in lists)
