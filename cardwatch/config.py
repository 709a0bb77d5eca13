"""Business constants of the screening rules, in one frozen place."""

from __future__ import annotations

from dataclasses import dataclass

# Day-first transaction time text: two-digit day and month, four-digit year,
# 24-hour clock with seconds. Read in UTC.
TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"

# Verdict labels stored in the ledger.
GENUINE = "GENUINE"
FRAUD = "FRAUD"


@dataclass(frozen=True)
class Rules:
    """Parameters of the control limit and of the three scoring rules.

    recent_n: newest non-fraud ledger rows per card behind the limit (rank ties kept).
    sigmas: standard deviations above the mean for the upper control limit.
    min_score: a member score must be strictly above this to pass.
    seconds_per_km: travel allowance; elapsed seconds / this = permitted km.
    earth_radius_km: sphere radius for the great-circle distance.
    """

    recent_n: int = 10
    sigmas: float = 3.0
    min_score: int = 200
    seconds_per_km: int = 4
    earth_radius_km: float = 6371.0


DEFAULT_RULES = Rules()

# Tables of the screening data, by name.
HISTORY = "txn_history"
MESSAGES = "txn_messages"
MEMBERS = "card_members"
SCORES = "member_scores"
GEO = "postcode_geo"

# Profile columns in their published order.
PROFILE_COLUMNS = [
    "card_id",
    "member_id",
    "joining_date",
    "purchase_date",
    "country",
    "city",
    "amount",
    "postcode",
    "transaction_date",
    "card_limit",
    "score",
]

# Largest lookup table that is broadcast to every task. The postcode table
# stays near 4,000 rows at any data volume; anything above this bound goes
# through a shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000
