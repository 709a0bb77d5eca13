"""Plain-Python versions of decoding, profiles and sequential scoring.

They follow the rules one message at a time, with no Spark, so the Spark jobs
can be checked against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

STRICT = r"[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]


def epoch(text):
    if text is None or not re.fullmatch(STRICT, text):
        return None
    try:
        return int(dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
    except ValueError:
        return None


def _text(x):
    if isinstance(x, bool):
        return "true" if x else "false"
    return x if isinstance(x, str) else json.dumps(x)


def decode(value):
    """(reason, fields): reason is None for a valid message."""
    if value is None:
        return "bad_json", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict) or any(isinstance(obj.get(f), (dict, list)) for f in FIELDS):
        return "bad_json", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    card = _text(obj["card_id"])
    if not re.fullmatch(r"[+-]?[0-9]+", card) or not -(2**63) <= int(card) < 2**63:
        return "bad_card", None
    amount = obj["amount"]
    if isinstance(amount, bool):
        return "bad_amount", None
    if isinstance(amount, str):
        if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", amount):
            return "bad_amount", None
        amount = float(amount.strip())
    amount = float(amount)
    if not math.isfinite(amount):
        return "bad_amount", None
    when = _text(obj["transaction_dt"])
    t = epoch(when)
    if t is None:
        return "bad_date", None
    return None, dict(card_id=card, member_id=_text(obj["member_id"]), amount=amount, postcode=_text(obj["postcode"]),
                      pos_id=_text(obj["pos_id"]), transaction_dt=when, epoch=t)


def haversine(a, b, radius=6371.0):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat = p2 - p1
    dlon = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlon / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(h)))


def score_sequentially(messages, cards, geo):
    """messages: (seq, value) pairs; cards: card_id -> dict(limit, score, postcode, dt); geo: postcode -> (lat, lon).

    Returns seq -> (status, speed_ok, elapsed, permitted, distance) for scored messages.
    """
    state = {c: dict(v, t=epoch(v["dt"])) for c, v in cards.items()}
    out = {}
    for seq, value in sorted(messages):
        reason, f = decode(value)
        if reason or f["card_id"] not in state:
            continue
        c = state[f["card_id"]]
        e = f["epoch"] - c["t"] if c["t"] is not None else None
        p = None if e is None else (abs(e) // 4) * (1 if e >= 0 else -1)
        a, b = geo.get(c["postcode"]), geo.get(f["postcode"])
        d = haversine(a, b) if a and b else None
        limit_ok = c["limit"] is not None and f["amount"] < c["limit"]
        score_ok = c["score"] is not None and c["score"] > 200
        speed_ok = d is not None and p is not None and d < p
        status = "GENUINE" if limit_ok and score_ok and speed_ok else "FRAUD"
        if status == "GENUINE":
            c["postcode"], c["dt"], c["t"] = f["postcode"], f["transaction_dt"], f["epoch"]
        out[seq] = (status, speed_ok, e, p, d)
    return out
