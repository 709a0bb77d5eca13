"""Language-model scores of whole texts, with a word-frequency score to compare them with."""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.attention import EDGE, Attention
from cardwatch.llm.common import COUNTED_AT_ONCE, map_arrow, share_file, slices, stored
from cardwatch.llm.subwords import word_ids

# Classes of subword ids; the most frequent ids have a class of their own.
CLASSES, OWN_CLASS = 128, 100
# So many of the other ids are grouped by which of the most frequent ids come before them.
GROUPED, CONTEXTS = 8192, 32
# Windows in one training step over all texts, and the size of that step.
WINDOWS, RATE = 256, 0.002


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts of ``text``, a binary column; A-Z count as lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                counts.update((text or b"").lower().split())
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    return texts.select("text").transform(map_arrow, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Spelling:
    """How the subwords of a word follow from its first one, learned from all training words.

    ``tokens`` and ``words`` say how many running and distinct words start with each
    subword id. ``later`` is the log10 share of an id among the subwords and
    word ends that follow, counted over distinct words; its last entry is the end.
    """

    tokens: np.ndarray
    words: np.ndarray
    later: np.ndarray

    def of_words(self, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First subword of each word, and the two parts of the word's share among words that start so.

        The share is (n + unseen) / total for a word seen n times.
        """
        first, lengths, all_ids = split_ids(ids)
        starts = np.cumsum(lengths) - lengths
        logs = np.add.reduceat(self.later[all_ids], starts) - self.later[first] + self.later[-1]
        return first, self.words[first] * 10.0 ** np.maximum(logs, -300), self.tokens[first] + self.words[first]


def split_ids(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First id and number of ids of each word, and all ids in turn; a word without ids counts as id 0."""
    ids = [i or bytes(4) for i in ids]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    all_ids = np.frombuffer(b"".join(ids), "<u4")
    return all_ids[np.cumsum(lengths) - lengths], lengths, all_ids


def learn_spelling(words: DataFrame, tokenizer_path: str) -> Spelling:
    """Count first and later subwords over all (word, n); as many lines reach the driver as the tokenizer has ids."""
    shared = share_file(words.sparkSession, tokenizer_path)
    size = word_ids(shared.value).tokenizer.get_vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, size))
        for batch in slices(batches, 50_000):
            first, _, all_ids = split_ids(word_ids(shared.value).of_words(batch["word"].to_pylist()))
            sums[0] += np.bincount(first, np.asarray(batch["n"]), size)
            starts = np.bincount(first, minlength=size)
            sums[1] += starts
            sums[2] += np.bincount(all_ids, minlength=size) - starts
        used = np.nonzero(sums.any(axis=0))[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used].astype(np.int64)) for row in sums)], names=["id", "tokens", "words", "later"])

    sums = [F.sum(c).alias(c) for c in ("tokens", "words", "later")]
    rows = words.transform(map_arrow, run, "id long, tokens long, words long, later long").groupBy("id").agg(*sums).toArrow()
    tokens, starts, later = np.zeros(size), np.ones(size), np.full(size + 1, 0.1)
    used = np.asarray(rows["id"])
    tokens[used], starts[used] = rows["tokens"], np.maximum(1, rows["words"])
    later[used] += np.asarray(rows["later"])
    later[-1] += np.asarray(rows["words"]).sum()
    return Spelling(tokens, starts, np.log10(later / later.sum()))


@dataclass(frozen=True)
class SubwordClasses:
    """The class of every subword id that starts a word, and its log10 share within the class."""

    of_id: np.ndarray
    share: np.ndarray

    @staticmethod
    def from_counts(n: np.ndarray, before: np.ndarray) -> SubwordClasses:
        """Frequent ids get a class each; others share one with ids that stand after the same ones.

        ``n`` is the frequency of every id. ``before`` has a row for each of the
        most frequent ids, by rank, and says how often each of the ``CONTEXTS``
        most frequent ids came before it. Ids without a row share the last class.
        """
        order = np.argsort(-n, kind="stable")
        of_id = np.full(len(n), CLASSES - 1, np.uint8)
        of_id[order[:OWN_CLASS]] = EDGE + 1 + np.arange(min(OWN_CLASS, len(n)))
        first, rest = EDGE + 1 + OWN_CLASS, order[OWN_CLASS:len(before)]
        if len(rest):
            seen = before[OWN_CLASS:len(before)][:len(rest)] + 5 * (before.sum(axis=0) + 1) / (before.sum() + before.shape[1])
            of_id[rest] = first + group_alike(np.sqrt(seen / seen.sum(axis=1, keepdims=True)), n[rest] + 1, CLASSES - 1 - first)
        n = n + 1
        return SubwordClasses(of_id, np.log10(n / np.bincount(of_id, n, CLASSES)[of_id]))


def group_alike(points: np.ndarray, weights: np.ndarray, groups: int, rounds: int = 20) -> np.ndarray:
    """Group number of each point by k-means; each first centre is the heaviest point far from those before it."""
    centres, far = points[[weights.argmax()]], np.full(len(points), np.inf)
    while len(centres) < groups:
        far = np.minimum(far, ((points - centres[-1])**2).sum(axis=1))
        centres = np.vstack([centres, points[(far * weights).argmax()]])
    for _ in range(rounds):
        group = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        total = np.bincount(group, weights, groups)
        sums = np.stack([np.bincount(group, weights * column, groups) for column in points.T], axis=1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres)
    return group


def tally(texts: DataFrame, cells_of: Callable[[list[bytes]], np.ndarray], size: int) -> np.ndarray:
    """How often each number below ``size`` is in what ``cells_of`` finds in the texts of a one-column table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in slices(batches):
            totals += np.bincount(cells_of(batch.column(0).to_pylist()), minlength=size)
        used = np.nonzero(totals)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["cell", "n"])

    sums = texts.transform(map_arrow, run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size)
    totals[np.asarray(sums["cell"])] = sums["n"]
    return totals


def count_before(coded: DataFrame, n: np.ndarray) -> np.ndarray:
    """How often each of the CONTEXTS most frequent ids (column) comes right before each of the GROUPED most frequent (row)."""
    rank = np.full(len(n) + 1, GROUPED)
    rank[np.argsort(-n, kind="stable")] = np.minimum(np.arange(len(n)), GROUPED)
    gap = np.array([len(n)], "<u4").tobytes()

    def pairs(texts: list[bytes]) -> np.ndarray:
        ranks = rank[np.frombuffer(gap.join(texts), "<u4")]
        last, this = ranks[:-1], ranks[1:]
        both = (last < CONTEXTS) & (this < GROUPED)
        return this[both] * CONTEXTS + last[both]

    return tally(coded.select("firsts"), pairs, GROUPED * CONTEXTS).reshape(GROUPED, CONTEXTS)


def count_pairs(coded: DataFrame) -> np.ndarray:
    """How often each class (column) follows each class (row) in all texts of ``classes``, their starts and ends included."""
    edge = bytes([EDGE])

    def pairs(texts: list[bytes]) -> np.ndarray:
        line = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
        return line[:-1].astype(np.int64) * CLASSES + line[1:]

    return tally(coded.select("classes"), pairs, CLASSES * CLASSES).reshape(CLASSES, CLASSES)


def train_on_all(model: Attention, coded: DataFrame) -> None:
    """Train on every window of all texts of ``classes``, once.

    The texts are dealt at random into parts. Each part goes on from ``model`` by
    itself, and the mean of their weights, by windows, becomes the model's. What
    reaches the driver has the size of one model. ``row`` tells the texts apart.
    """
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ours, rng, seen = copy.deepcopy(shared.value), np.random.default_rng(7), 0

        def steps() -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
            nonlocal seen
            for batch in slices(batches):
                x, target, _ = ours.windows(batch["classes"].to_pylist())
                seen += len(x)
                for chosen in np.array_split(rng.permutation(len(x)), -(-len(x) // WINDOWS)):
                    yield RATE, x[chosen], target[chosen]

        ours.fit(steps())
        if seen:
            cells = np.concatenate([[1.0], *(w.ravel() for w in ours.weights.values())]) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "total"])

    dealt = coded.select("row", "classes").repartition("row").sortWithinPartitions(F.xxhash64("row"))
    sums = dealt.select("classes").transform(map_arrow, run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    if len(sums):
        totals = np.asarray(sums["total"])[np.argsort(np.asarray(sums["cell"]))]
        start = 1
        for k, w in model.weights.items():
            model.weights[k] = (totals[start:start + w.size] / totals[0]).reshape(w.shape).astype(np.float32)
            start += w.size


@dataclass(frozen=True)
class CommonWords:
    """The most frequent training words: their places in the arrays, whose last entry stands for all other words.

    ``firsts`` are first subwords, ``logs`` log10(n + 1), and ``shares`` the log10
    share among words with the same first subword.
    """

    places: dict[bytes, int]
    firsts: np.ndarray
    logs: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(words: DataFrame, entries: int, spelling: Spelling, tokenizer_json: str) -> CommonWords:
        top = words.orderBy(F.desc("n"), "word").limit(entries).toArrow()
        common, n = top["word"].to_pylist(), np.asarray(top["n"]).astype(float)
        firsts, logs, shares = np.zeros(len(n) + 1, "<u4"), np.zeros(len(n) + 1), np.zeros(len(n) + 1)
        if common:
            firsts[:-1], unseen, total = spelling.of_words(word_ids(tokenizer_json).of_words(common))
            logs[:-1], shares[:-1] = np.log10(n + 1), np.log10((n + unseen) / total)
        return CommonWords({word: place for place, word in enumerate(common)}, firsts, logs, shares)


def score_texts(documents: DataFrame, tokenizer_path: str, training: Column, id_column: str = "doc_id", text_column: str = "text",
                sample_texts: int = 600, common_words: int = 100_000) -> DataFrame:
    """Score every whole text with models learned from the rows where ``training`` is true.

    Returns one row per input row: the id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens`` (tokens there),
    ``base_score`` and ``score``. Both scores are log10 probabilities of the whole text.

    ``base_score`` takes each token's frequency in all training texts, plus one.
    The ``common_words`` most frequent words are looked up in a table of that
    size; the others are joined with their counts.

    ``score`` comes from a self-attention model over the subword ids that start
    words. It predicts the class of each word's first subword from those before
    it, in overlapping windows that score every word once. The subword's share in
    its class, and the word's share among those that start with it, come from
    counts over all training texts; a word never seen is spelled in subwords. Every
    training text is trained on. Only the start of the attention weights comes
    from about ``sample_texts`` of them.

    Null and empty texts are the end alone. Rows that repeat are scored each.
    Without training texts every frequency is 0 and the model is untrained. An
    empty table gives no rows. Other columns are not read.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), training.alias("training"))
    learned = texts.where("training")
    words = stored(count_words(learned), "word-counts")
    totals = words.agg(F.count("*"), F.sum("n")).first()
    ends = learned.count()
    distinct, tokens = totals[0] + (ends > 0), (totals[1] or 0) + ends
    floor = math.log10(tokens + distinct + 1)
    tokenizer = share_file(spark, tokenizer_path)
    spelling = learn_spelling(words, tokenizer_path)
    shared = spark.sparkContext.broadcast((CommonWords.of(words, common_words, spelling, tokenizer.value), spelling, ends))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, spelling, ends = shared.value
        encoder = word_ids(tokenizer.value)
        for batch in slices(batches, 128):
            known, sums, sizes, shares, firsts, ends_at = [], [], [], [], [], [0]
            rare: tuple[list, list, list] = ([], [], [])
            for text in batch["text"].to_pylist():
                words = (text or b"").lower().split()
                at = np.fromiter(map(common.places.get, words, repeat(-1)), np.int64, len(words))
                first, share = common.firsts[at], common.shares[at].sum()
                missing = np.nonzero(at < 0)[0]
                if len(missing):
                    others = [words[i] for i in missing.tolist()]
                    times = Counter(others)
                    starts, unseen, total = spelling.of_words(encoder.of_words(list(times)))
                    start_of = dict(zip(times, starts.tolist()))
                    first[missing] = [start_of[w] for w in others]
                    share += np.log10(unseen / total) @ np.fromiter(times.values(), float, len(times))
                    for column, values in zip(rare, (times.keys(), times.values(), unseen.tolist())):
                        column.extend(values)
                ends_at.append(len(rare[0]))
                known.append(len(words) - len(missing) + (ends > 0))
                sums.append(common.logs[at].sum() + math.log10(ends + 1))
                sizes.append(len(words) + 1)
                shares.append(share)
                firsts.append(first.tobytes())
            others = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(rare, (pa.binary(), pa.int64(), pa.float64()))], ["word", "times", "unseen"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["training"], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(sums, pa.float64()),
                 pa.array(shares, pa.float64()), pa.array(firsts, pa.binary()), pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), others)],
                names=["id", "training", "n_tokens", "n_known", "logs", "share", "firsts", "rare"])

    numbers = f"id {id_type}, n_tokens long, n_known long, logs double"
    read_texts = stored(texts.transform(map_arrow, read, f"id {id_type}, training boolean, n_tokens long, n_known long, logs double, share double, "
                                        "firsts binary, rare array<struct<word:binary,times:bigint,unseen:double>>")
                        .withColumn("row", F.monotonically_increasing_id()), "text-subwords")
    before = count_before(read_texts.where("training"), spelling.tokens)
    classes = spark.sparkContext.broadcast(SubwordClasses.from_counts(spelling.tokens, before))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id, share = classes.value.of_id, classes.value.share
        for batch in slices(batches):
            firsts = [np.frombuffer(f, "<u4") for f in batch["firsts"].to_pylist()]
            shares = np.array([share[f].sum() for f in firsts]) + np.asarray(batch["share"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(shares, pa.float64()), pa.array([of_id[f].tobytes() for f in firsts], pa.binary())],
                                             names=[*kept, "share", "classes"])

    kept = ["row", "training", "id", "n_tokens", "n_known", "logs"]
    coded = stored(read_texts.select(*kept, "share", "firsts").transform(
        map_arrow, classify, f"row long, training boolean, {numbers}, share double, classes binary"), "text-classes")
    model, learned = Attention(CLASSES), coded.where("training")
    if ends:
        model.start_from(count_pairs(learned))
        draw = F.pmod(F.xxhash64("row"), F.lit(1_000_000)) / 1_000_000
        sample = learned.where(draw < sample_texts / ends).select("classes").limit(2 * sample_texts).collect()
        model.train(*model.windows([bytes(r["classes"]) for r in sample])[:2])
        train_on_all(model, learned)
    trained = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            scores = trained.value.score(batch["classes"].to_pylist()) / math.log(10) + np.asarray(batch["share"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("row", "id", "n_tokens", "n_known", "logs")), pa.array(scores)],
                                             names=["row", "id", "n_tokens", "n_known", "logs", "score"])

    scored = stored(coded.select("row", "id", "n_tokens", "n_known", "logs", "share", "classes").transform(
        map_arrow, score, f"row long, {numbers}, score double"), "text-scores")
    times, n = F.col("times"), F.col("n")
    rare = (read_texts.select("row", F.inline("rare")).join(words, "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(times * F.log10(n + 1)).alias("rare_logs"),
                 F.sum(times * (F.log10(n + F.col("unseen")) - F.log10("unseen"))).alias("rare_share")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("rare_share", F.lit(0.0))).alias("score"))
