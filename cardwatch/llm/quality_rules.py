"""Quality rules: one pass measures and tests everything, policies read the stored bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, slices, word_runs

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_shouts"]

# Bit of each rule in a ledger's ``failed``. A rule keeps its bit for good; new rules get new bits.
RULES: dict[str, tuple[int, str]] = {
    "too_short": (0, "n_words < 20"),
    "repeated_passages": (1, "100 * n_repeat_words > 30 * n_words"),
    "symbols": (2, "10 * n_symbols > n_words"),
    "shouting": (3, "n_letters >= 20 and 2 * n_capitals > n_letters"),
    "exclamations": (4, "n_words >= 20 and 3 * n_shouts > n_words"),
    "word_length": (5, "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
    "repeated_lines": (6, "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[r][0] for r in self.rules)


BASE = Policy("base-1", ("too_short", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(RULES))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word run found twice or more in the text."""
    if len(words) <= window:
        return 0
    runs = word_runs(words, window)
    seen: set[bytes] = set()
    again = {r for r in runs if r in seen or seen.add(r)} if len(set(runs)) < len(runs) else ()
    covered = total = 0
    for start, run in enumerate(runs):
        if run in again:
            total += start + window - max(covered, start)
            covered = start + window
    return total


def measure(text: str) -> list[int]:
    """The values of MEASURES for one text."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    letters = sum(map(str.isalpha, text)) if len(words) else 0
    return [len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), letters, sum(map(str.isupper, text)) if letters else 0, text.count("!")]


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text once and test every rule: the id, MEASURES and ``failed``.

    ``failed`` has a bit for each rule in RULES that the text fails. Words are
    runs of anything but ASCII white space. A null text measures as an empty
    one: all zeros, ``too_short``. An empty table gives no rows; rows that repeat
    are measured each; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [measure(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(x, pa.int64()) for x in zip(*values))], names=["id", *MEASURES])

    id_type = documents.schema[id_column].dataType.simpleString()
    measured = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).transform(map_arrow, run, ", ".join([f"id {id_type}", *(f"{m} long" for m in MEASURES)]))
    bits = [F.when(F.expr(test), 1 << bit).otherwise(0) for bit, test in RULES.values()]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long")).withColumnRenamed("id", id_column)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """True where none of the policy's rules failed."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: (rule, n_failed, n_only, n_kept_without).

    ``n_failed`` documents fail the rule, ``n_only`` fail no other rule of the
    policy, and ``n_kept_without`` would be kept if the policy lacked the rule.
    Works on counts of equal bit patterns and reads no text.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r][0]).cast("long").alias("bit")) for r in policy.rules))
    each = patterns.select("bits", "n", F.inline(rules))

    def count(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).cast("long")

    own = F.col("bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("bits") == F.col("bit")
    return each.groupBy("rule").agg(count(own).alias("n_failed"), count(alone).alias("n_only"),
                                    count(alone | (F.col("bits") == 0)).alias("n_kept_without"))
