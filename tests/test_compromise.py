"""Compromise points against a plain loop over all pairs of a card's rows."""

import re

import pytest

from cardwatch.operators.compromise import FOLLOW_SECONDS, compromise_points as find_points
from cardwatch.plans.jobs import compromise_points, history_ledger

from plain_scoring import epoch


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_equal_a_plain_loop(spark, data_root, folder):
    by_card = {}
    for r in history_ledger(spark, f"{data_root}/{folder}").collect():
        if r.postcode is not None and r.status is not None and epoch(r.transaction_dt) is not None:
            by_card.setdefault(r.card_id, []).append((epoch(r.transaction_dt), r.postcode, r.status == "FRAUD"))
    visited, followed = {}, {}
    for card, rows in by_card.items():
        frauds = [(at, place) for at, place, fraud in rows if fraud]
        for at, place, fraud in rows:
            if not fraud:
                visited.setdefault(place, set()).add(card)
                if any(0 < later - at <= FOLLOW_SECONDS and other != place for later, other in frauds):
                    followed.setdefault(place, set()).add(card)
    got = {r.postcode: (r.cards, r.followed_cards, r.lift) for r in compromise_points(spark, f"{data_root}/{folder}").collect()}
    base = sum(map(len, followed.values())) / sum(map(len, visited.values()))
    assert got.keys() == visited.keys()
    for place, cards in visited.items():
        hit = len(followed.get(place, ()))
        assert got[place][:2] == (len(cards), hit)
        assert got[place][2] == (pytest.approx(hit / len(cards) / base) if base else None)


def test_a_busy_card_is_not_read_again_for_each_visit(spark):
    # Made-up visits: fraud elsewhere follows the first at the last second that counts, the second one second too late.
    rows = [("1", "A", "01-01-2024 00:00:10", "GENUINE"), ("1", "C", "01-01-2024 00:00:09", "GENUINE"), ("1", "B", "31-01-2024 00:00:10", "FRAUD")]
    points = find_points(spark.createDataFrame(rows, "card_id string, postcode string, transaction_dt string, status string"))
    assert {r.postcode: r.followed_cards for r in points.collect()} == {"A": 1, "C": 0}
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", points._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
