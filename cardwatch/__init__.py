"""cardwatch: card-transaction screening on Spark.

The package loads card transaction history into a keyed ledger, builds one
profile per card (a statistical spending limit, the member's score and the
last accepted place and time), and labels incoming transactions GENUINE or
FRAUD by amount, score and travel speed. The same per-card scoring runs as a
batch replay, as a sliced replay and on a Structured Streaming query.

Subpackages:

- ``sources``: table, CSV dump and message-stream readers, versioned writers.
- ``functions``: column expressions (strict time parsing, keys, distance,
  message decoding).
- ``operators``: DataFrame -> DataFrame building blocks (ledger, profile,
  rules, sequential scoring, reports).
- ``plans``: jobs that wire the operators over the input tables.
- ``streaming``: the scoring stream and its monitors.
"""

__version__ = "0.1.0"
