"""Replaying the retained message log as batch jobs.

Within a slice, a card with more than ``chunk_rows`` rows is split into seq
chunks that are folded in parallel (:func:`fold_with_hot_chunks`), so that a
card carrying a large share of the log does not leave one task folding it
alone.

The log is scored in consecutive seq slices (one by default). Each slice is
one Spark job: the slice's scoring rows are joined to each card's saved
anchor, folded per card in seq order, and the scored rows and the advanced
anchors are written to shared storage before the next slice starts. Slicing
bounds the work one job holds, so a very long log is replayed in steps that
each finish and persist; the fold itself streams each card's rows and needs
no memory per card. The slice boundaries do not change any verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_RULES, Rules
from cardwatch.functions.decode import classify_messages, rejected_messages, valid_messages
from cardwatch.functions.geo import locations
from cardwatch.operators import ledger as L
from cardwatch.operators import profile as P
from cardwatch.operators import reports as R
from cardwatch.operators import rules as RU
from cardwatch.operators import scoring as S
from cardwatch.plans.jobs import inputs, publish_profile
from cardwatch.session import run_dir
from cardwatch.sources.ledger_table import LedgerTable
from cardwatch.sources.tables import publish_and_read

# Rows of one card above which the card is split into chunks folded in parallel.
CHUNK_ROWS = 1_000_000
# Rows of history and messages for which the ledger gets one bucket. A merge sorts a bucket twice in one task, which
# takes up to 0.7 KB a row, so that a bucket of this size stays in memory whatever the ledger's size.
BUCKET_ROWS = 250_000


@dataclass
class Replay:
    scored: DataFrame
    anchors: DataFrame


def slice_bounds(rows: DataFrame, slices: int) -> list[tuple[int | None, int | None]]:
    """``slices`` consecutive seq ranges [lo, hi) covering every row (open at both ends).

    Boundaries come from approximate quantiles of seq; only slices - 1 numbers
    reach the driver.
    """
    if slices <= 1:
        return [(None, None)]
    probs = [i / slices for i in range(1, slices)]
    cuts = sorted({int(c) for c in rows.approxQuantile("seq", probs, 0.001)})
    edges = [None] + cuts + [None]
    return [(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]


def _in_slice(rows: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("seq") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("seq") < F.lit(hi))
    return rows.where(cond)


def hot_cards(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Cards with more than ``chunk_rows`` rows: (card_id, first_seq, width).

    A chunk is a stretch of ``width`` seq values, so a row's chunk follows from
    its seq alone. The width gives chunks of ``chunk_rows`` rows when a card's
    rows are spread evenly over the log; where they are not, chunks differ in
    size and some are empty, which changes no verdict. ``rows`` needs only
    card_id and seq, and may hold more rows than are scored.
    """
    sizes = rows.groupBy("card_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n"))
    chunks = f"((n + {chunk_rows - 1}) div {chunk_rows})"
    return sizes.where(F.col("n") > chunk_rows).selectExpr(
        "card_id", "first_seq", f"(last_seq - first_seq) div {chunks} + 1 as width")


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def fold_with_hot_chunks(rows: DataFrame, places: DataFrame, folder: str, rules: Rules = DEFAULT_RULES,
                         chunk_rows: int = CHUNK_ROWS, keys: DataFrame | None = None) -> DataFrame:
    """Sequential scoring of ``rows`` with hot cards split into chunks folded in parallel.

    Two runs of the recurrence coincide from the first row both accept, so a
    chunk's result hardly depends on the anchor it starts from. Round 0 folds
    every chunk from the card's starting anchor. After each round, each chunk
    is given the anchor its predecessor ended with; only chunks whose starting
    anchor changed are folded again, until none changes. A card's first chunk
    is exact from round 0, and chunk k is exact by round k at the latest, so
    the result is exactly the sequential one; typically two or three rounds
    settle every chunk. Only hot cards' chunks take part after round 0.

    ``keys`` (card_id, seq), when given, is a cheaper superset of ``rows`` to
    find hot cards and cut points from, such as the stored decoded messages.
    """
    spark = rows.sparkSession
    hot = publish_and_read(hot_cards(keys if keys is not None else rows, chunk_rows), f"{folder}/hot_cards")
    if hot.isEmpty():
        return S.finish_scored(S.score_in_order(S.fold_input(rows, places), rules))

    position = F.coalesce(F.expr("(seq - first_seq) div width"), F.lit(0)).cast("int")
    chunked = rows.join(hot, on="card_id", how="left").withColumn("chunk", position).drop("first_seq", "width")
    chunked = publish_and_read(chunked, f"{folder}/chunked")
    hot_rows = chunked.join(hot, on="card_id", how="left_semi")
    chunks = hot_rows.groupBy("card_id", "chunk").agg(
        F.max("anchor_postcode").alias("e_pc"), F.max("anchor_dt").alias("e_dt"), F.max("anchor_ts").alias("e_ts")
    )
    # Chunks without rows do not exist; each chunk hands its anchor to the next one that does.
    following = F.lead("chunk").over(Window.partitionBy("card_id").orderBy("chunk"))
    entries = publish_and_read(chunks.withColumn("next_chunk", following), f"{folder}/entries/round=000")

    def scored_of(part: DataFrame) -> DataFrame:
        folded = S.score_in_order(S.fold_input(part, places), rules)
        return folded.withColumn("txn_ts", F.timestamp_seconds("txn_epoch")).select(*S.SCORED_COLUMNS, "chunk")

    scored_of(chunked).write.mode("errorifexists").parquet(f"{folder}/rounds/round=0")
    todo = entries
    r = 0
    while True:
        done = spark.read.parquet(f"{folder}/rounds/round={r}")
        genuine_last = (
            done.join(hot, on="card_id", how="left_semi")
            .where(F.col("status") == F.lit("GENUINE"))
            .groupBy("card_id", "chunk")
            .agg(F.max_by(F.struct("postcode", "transaction_dt", "txn_ts"), F.col("seq")).alias("g"))
        )
        exits = todo.where("next_chunk is not null").join(genuine_last, on=["card_id", "chunk"], how="left").select(
            "card_id",
            F.col("next_chunk").alias("chunk"),
            F.when(F.col("g").isNotNull(), F.col("g.postcode")).otherwise(F.col("e_pc")).alias("x_pc"),
            F.when(F.col("g").isNotNull(), F.col("g.transaction_dt")).otherwise(F.col("e_dt")).alias("x_dt"),
            F.when(F.col("g").isNotNull(), F.col("g.txn_ts")).otherwise(F.col("e_ts")).alias("x_ts"),
        )
        moved = entries.join(exits, on=["card_id", "chunk"], how="inner").where(
            ~(_same("e_pc", "x_pc") & _same("e_dt", "x_dt") & _same("e_ts", "x_ts"))
        )
        todo = publish_and_read(
            moved.select("card_id", "chunk", "next_chunk", F.col("x_pc").alias("e_pc"), F.col("x_dt").alias("e_dt"),
                         F.col("x_ts").alias("e_ts")),
            f"{folder}/entries/round={r + 1:03d}",
        )
        if todo.isEmpty():
            break
        r += 1
        kept = entries.join(todo.select("card_id", "chunk"), on=["card_id", "chunk"], how="left_anti")
        entries = publish_and_read(kept.unionByName(todo), f"{folder}/entries/all={r:03d}")
        again = chunked.join(todo, on=["card_id", "chunk"], how="inner").select(
            *[c for c in chunked.columns if c not in ("anchor_postcode", "anchor_dt", "anchor_ts")],
            F.col("e_pc").alias("anchor_postcode"), F.col("e_dt").alias("anchor_dt"), F.col("e_ts").alias("anchor_ts"),
        )
        scored_of(again).write.mode("errorifexists").parquet(f"{folder}/rounds/round={r}")

    every = spark.read.parquet(f"{folder}/rounds")
    last = every.groupBy("card_id", "chunk").agg(F.max("round").alias("round"))
    return every.join(last, on=["card_id", "chunk", "round"], how="left_semi").select(*S.SCORED_COLUMNS)


def replay_slices(
    rows: DataFrame,
    places: DataFrame,
    folder: str,
    bounds: list[tuple[int | None, int | None]],
    saved: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    chunk_rows: int = CHUNK_ROWS,
    keys: DataFrame | None = None,
) -> Replay:
    """Score ``rows`` (see :func:`cardwatch.operators.scoring.scoring_rows`) slice by slice.

    ``saved`` holds anchors to start from (later in time than the profile's
    wins). After every slice the anchors are written to ``folder`` and the next
    slice starts from them.
    """
    spark = rows.sparkSession
    anchors = saved
    for k, (lo, hi) in enumerate(bounds):
        part = S.start_from_saved(_in_slice(rows, lo, hi), anchors)
        slice_keys = _in_slice(keys, lo, hi) if keys is not None else None
        scored = fold_with_hot_chunks(part, places, f"{folder}/chunks/slice={k:06d}", rules, chunk_rows, slice_keys)
        scored_path = f"{folder}/scored/slice={k:06d}"
        scored.write.mode("errorifexists").parquet(scored_path)
        written = spark.read.parquet(scored_path)
        anchor_path = f"{folder}/anchors/slice={k:06d}"
        S.advanced_anchors(written, anchors).write.mode("errorifexists").parquet(anchor_path)
        anchors = spark.read.parquet(anchor_path)
    all_scored = spark.read.parquet(f"{folder}/scored").drop("slice").select(*S.SCORED_COLUMNS)
    if anchors is None:
        anchors = spark.createDataFrame([], "card_id string, anchor_postcode string, anchor_dt string, anchor_ts timestamp, anchor_seq long")
    return Replay(scored=all_scored, anchors=anchors)


class ReplayJob:
    """A replay of the whole message log; each output is computed and published when first asked for.

    A report that reads only verdicts therefore never writes the ledger or the
    quarantine. ``keeps_ledger`` says that the ledger will be asked for: the
    keyed history is then stored first and the profile is built from it, so
    history is collapsed once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, slices: int = 1,
                 chunk_rows: int = CHUNK_ROWS, keeps_ledger: bool = False):
        self.spark = spark
        self.tables = inputs(spark, data_dir)
        self.rules = rules
        self.slices = slices
        self.chunk_rows = chunk_rows
        self.keeps_ledger = keeps_ledger
        self.folder = run_dir(spark, "batch_replay")

    @cached_property
    def ledger_table(self) -> LedgerTable:
        rows = self.tables.history.count() + self.tables.messages.count()
        return LedgerTable(self.spark, f"{self.folder}/ledger", buckets=max(16, -(-rows // BUCKET_ROWS)))

    @cached_property
    def keyed_history(self) -> DataFrame:
        """The ledger's rows from history, stored before any scored row."""
        backfill = L.history_ledger_rows(L.ledger_backfill(self.tables.history, self.ledger_table.buckets))
        return self.ledger_table.merge(backfill, dealt=True).where("source = 'history'")

    @cached_property
    def profile(self) -> DataFrame:
        """Card profiles before the first message."""
        ledger = self.keyed_history if self.keeps_ledger else L.collapse_history(self.tables.history)
        return publish_profile(P.profile_refresh(ledger, self.tables.members, self.tables.scores, self.rules), self.folder)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every message with its fields or its reject reason, laid out by seq when slices will read ranges of it."""
        messages = self.tables.messages
        if self.slices > 1:
            messages = messages.repartitionByRange("seq")
        # Only the quarantine reads the raw text again.
        text = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
        return publish_and_read(classify_messages(messages).withColumn("value", text), f"{self.folder}/decoded")

    @cached_property
    def valid(self) -> DataFrame:
        return valid_messages(self.decoded)

    @cached_property
    def rejects(self) -> DataFrame:
        """Quarantine of messages that fail validation."""
        return publish_and_read(rejected_messages(self.decoded), f"{self.folder}/quarantine")

    @cached_property
    def unknown(self) -> DataFrame:
        """Valid messages of cards without a usable profile."""
        return publish_and_read(RU.unknown_cards(self.valid, P.card_lookup(self.profile)), f"{self.folder}/unknown_cards")

    @cached_property
    def replay(self) -> Replay:
        places = locations(self.tables.geo)
        rows = S.scoring_rows(self.valid, P.card_lookup(self.profile), places, self.rules)
        keys = self.valid.select("card_id", "seq")
        return replay_slices(rows, places, self.folder, slice_bounds(keys, self.slices), None, self.rules, self.chunk_rows, keys)

    @property
    def scored(self) -> DataFrame:
        return self.replay.scored

    @property
    def anchors(self) -> DataFrame:
        return self.replay.anchors

    @cached_property
    def ledger(self) -> DataFrame:
        """History and scored rows, the first write of a key winning."""
        self.keyed_history
        return self.ledger_table.merge(L.scored_ledger_rows(self.scored))

    @cached_property
    def refreshed_profile(self) -> DataFrame:
        """Card profiles rebuilt from the ledger after scoring."""
        profile = P.profile_refresh(self.ledger, self.tables.members, self.tables.scores, self.rules)
        return publish_profile(profile, f"{self.folder}/refreshed")

    @cached_property
    def advanced_profile(self) -> DataFrame:
        """The profile with each card's place and time moved to its last accepted message."""
        return publish_and_read(R.advance_profile(self.profile, self.anchors), f"{self.folder}/advanced_profile")


def run_batch_replay(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    slices: int = 1,
    chunk_rows: int = CHUNK_ROWS,
) -> ReplayJob:
    """Re-score the whole message log from its start, as the stream would, and publish every output.

    These are the profile, the quarantine of rejected messages, the unknown-card
    side output, the scored rows, the ledger with first-written scored rows and
    the profile advanced to each card's last accepted transaction.
    """
    job = ReplayJob(spark, data_dir, rules, slices, chunk_rows, keeps_ledger=True)
    for output in ("profile", "rejects", "unknown", "scored", "ledger", "advanced_profile"):
        getattr(job, output)
    return job


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the whole message log, equal to the stream's final result."""
    return run_batch_replay(spark, data_dir).scored


def sliced_replay(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """The log replayed in ``slices`` consecutive seq ranges, anchors carried between them."""
    return ReplayJob(spark, data_dir, slices=slices).scored


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after merging the replay's scored rows, first write of a key winning."""
    return ReplayJob(spark, data_dir, keeps_ledger=True).ledger


def advance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with each card's place and time moved to its last accepted message."""
    return ReplayJob(spark, data_dir).advanced_profile


def refresh_after_scoring(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profiles rebuilt from the ledger after scoring, published as a new version."""
    return ReplayJob(spark, data_dir, rules, keeps_ledger=True).refreshed_profile


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose limit or anchor changed between the profile before scoring and after the refresh."""
    job = ReplayJob(spark, data_dir, keeps_ledger=True)
    return R.profile_changes(job.profile, job.refreshed_profile)


def anchor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose sequential verdict differs from the fixed-profile verdict."""
    job = ReplayJob(spark, data_dir)
    enriched = RU.enrich_incoming(job.valid, P.card_lookup(job.profile))
    fixed = RU.fixed_profile_verdicts(RU.with_rules(RU.with_distance(enriched, locations(job.tables.geo))))
    return R.anchor_effect(job.scored, fixed)


def daily_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ReplayJob(spark, data_dir)
    return R.daily_verdict_counts(job.scored, job.unknown)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_failure_counts(ReplayJob(spark, data_dir).scored)


def card_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ReplayJob(spark, data_dir)
    return R.card_verdict_summary(job.scored, job.profile)


def late_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_duplicate_report(ReplayJob(spark, data_dir).scored)


def verdict_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ReplayJob(spark, data_dir)
    return R.verdict_feed(job.scored, job.unknown)


def refresh_and_resume(spark: SparkSession, data_dir: str, cut_seq: int | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score up to a cut, refresh the profile from the ledger, then resume from the saved anchors.

    Phase 1 scores messages with seq < cut from the history profile. The new
    profile is built from the ledger after phase 1 and published as a new
    version. Phase 2 scores the rest with the new limits, scores and known
    cards, each card starting from the later of its saved anchor and the new
    profile's anchor. The default cut is the middle of the seq range.
    """
    t = inputs(spark, data_dir)
    folder = run_dir(spark, "refresh_and_resume")
    places = locations(t.geo)
    decoded = publish_and_read(classify_messages(t.messages), f"{folder}/decoded")
    valid = valid_messages(decoded)
    if cut_seq is None:
        lo, hi = t.messages.agg(F.min("seq"), F.max("seq")).first()
        cut_seq = (lo + hi) // 2 if lo is not None else 0

    before = publish_profile(P.profile_refresh(L.collapse_history(t.history), t.members, t.scores, rules), f"{folder}/phase1")
    rows1 = S.scoring_rows(valid.where(F.col("seq") < cut_seq), P.card_lookup(before), places, rules)
    phase1 = replay_slices(rows1, places, f"{folder}/phase1", [(None, None)], None, rules)

    ledger = publish_and_read(L.upsert_ledger(L.ledger_backfill(t.history), phase1.scored), f"{folder}/phase1/ledger")
    after = publish_profile(P.profile_refresh(ledger, t.members, t.scores, rules), f"{folder}/phase2")
    rows2 = S.scoring_rows(valid.where(F.col("seq") >= cut_seq), P.card_lookup(after), places, rules)
    phase2 = replay_slices(rows2, places, f"{folder}/phase2", [(None, None)], phase1.anchors, rules)
    return phase1.scored.unionByName(phase2.scored)


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the replay's verdicts and accepted spend across all cards the member holds."""
    job = ReplayJob(spark, data_dir)
    return R.member_exposure(job.scored, job.tables.members)
