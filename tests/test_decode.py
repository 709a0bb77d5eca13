import json

from cardwatch.functions.decode import classify_messages

from plain_scoring import decode

# Made-up messages for the test, including broken and odd ones.
GOOD = {"card_id": 101, "member_id": "1", "amount": 250, "postcode": "01234", "pos_id": 7, "transaction_dt": "02-01-2024 10:00:00"}


def msg(**change):
    m = dict(GOOD)
    for k, v in change.items():
        if v is ...:
            m.pop(k)
        else:
            m[k] = v
    return json.dumps(m)


CASES = [
    (json.dumps(GOOD), None),
    (msg(amount="12.50", card_id="+101"), None),
    (msg(amount=" 12.5 "), None),
    (msg(amount="1e3", extra={"x": 1}), None),
    ('{"card_id": 101, "member_id": "1", "amount": 2', "bad_json"),
    (None, "bad_json"),
    ("[1, 2]", "bad_json"),
    ('"text"', "bad_json"),
    (msg(postcode={"a": 1}), "bad_json"),
    (msg(pos_id=[1]), "bad_json"),
    (msg(member_id=...), "missing_field"),
    (msg(amount=None), "missing_field"),
    (msg(card_id="4100 0000 0000 0001"), "bad_card"),
    (msg(card_id="99999999999999999999"), "bad_card"),
    (msg(card_id=1.5), "bad_card"),
    (msg(amount="12,50"), "bad_amount"),
    (msg(amount="n/a"), "bad_amount"),
    (msg(amount="NaN"), "bad_amount"),
    (msg(amount=True), "bad_amount"),
    (msg(transaction_dt="2024-01-02 10:00:00"), "bad_date"),
    (msg(transaction_dt="31-02-2024 10:00:00"), "bad_date"),
    (msg(transaction_dt="02-01-2024 10:00:00 PM"), "bad_date"),
    (msg(card_id="x", amount="y", transaction_dt="z"), "bad_card"),
    (msg() + " trailing", "bad_json"),
    (msg() + msg(), "bad_json"),
    (msg() + ", " + msg(), "bad_json"),
    (msg()[:-1] + ', "note": 1, "note": {"a": 1, "a": 2}}', None),
    (msg(amount=True)[:-1] + ', "note": 1, "note": 2}', "bad_amount"),
    (msg(pos_id=...)[:-1] + ', "note": 1, "note": 2}', "missing_field"),
    (msg(pos_id=[1])[:-1] + ', "note": 1, "note": 2}', "bad_json"),
    (msg()[:-1] + ', "note": 1, "note": 2', "bad_json"),
    (msg()[:-1] + ', "note": 1, "note": 2} trailing', "bad_json"),
    (msg(card_id=101.0), "bad_card"),
    (msg(card_id="101\n"), "bad_card"),
    (msg(transaction_dt="02-01-2024 10:00:00\n"), "bad_date"),
    (msg().replace('"pos_id": 7', '"note": "\\"pos_id\\": 9.90", "pos_id": 12.50'), None),
    (msg().replace('"pos_id": 7', '"meta": {"a": [{"pos_id": 9.90}], "pos_id": 8.80}, "pos_id": 12.50, "more": [{"pos_id": 1.10}]'), None),
    (msg().replace('"pos_id": 7', '"pos_id": -0'), None),
    (msg().replace('"pos_id": 7', '"pos_id": ' + "1234567890" * 4 + "12345"), None),
]


# Number texts as sent, where json.loads forgets them.
POS_IDS = {len(CASES) - 4: "12.50", len(CASES) - 3: "12.50", len(CASES) - 2: "-0"}


def test_reasons_match_plain_decoder(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "seq long, value string")
    got = {r.seq: r for r in classify_messages(df).collect()}
    for i, (value, want) in enumerate(CASES):
        assert got[i].reject_reason == want, value
        assert decode(value)[0] == want, value
        if want is None:
            fields = decode(value)[1]
            assert got[i].card_id == fields["card_id"]
            assert got[i].amount == fields["amount"]
            assert got[i].pos_id == POS_IDS.get(i, fields["pos_id"])
            assert got[i].postcode == fields["postcode"]


def test_each_message_once(spark, data_root):
    from cardwatch.functions.decode import rejected_messages, valid_messages

    msgs = spark.read.parquet(f"{data_root}/odd/txn_messages.parquet")
    c = classify_messages(msgs)
    v, r = valid_messages(c), rejected_messages(c)
    assert v.count() + r.count() == msgs.count()
    assert v.join(r, "seq").count() == 0
    plain = {row.seq: decode(row.value)[0] for row in msgs.select("seq", "value").collect()}
    for row in r.collect():
        assert plain[row.seq] == row.reject_reason
    assert sum(1 for x in plain.values() if x is None) == v.count()
