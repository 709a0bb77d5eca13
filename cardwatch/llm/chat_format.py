"""Chat formatting with any template, and the span of every turn in its output."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, slices

Turn = tuple[str, str]  # role, text
# A template is any function from whole turn lists to text; nothing else is known of it.
Render = Callable[[list[Turn]], str]

# Strings that steer common chat models. In a turn's text they are plain text.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
            "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
_CONTROL_START = re.compile(f"(?=(?:{'|'.join(map(re.escape, CONTROLS))}))(.)")
_ESCAPE = re.compile(r"\\([\\.])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
# Stands for a turn's text while its place is looked for; a noncharacter, so no text needs it.
MARK = "\uffff\ufffe\uffff"


def escape(text: str) -> str:
    r"""Break up control strings: ``\`` becomes ``\\``, and ``\.`` follows the first character of each."""
    return _CONTROL_START.sub(r"\1\\.", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` got."""
    return _ESCAPE.sub(lambda m: "\\" if m[1] == "\\" else "", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn's role and text between control strings, both escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` got, read from its output alone."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Span:
    """Where a turn stands in the output: all of it, and its text alone (code points, end exclusive)."""

    start: int
    end: int
    text_start: int
    text_end: int
    rewrites: bool


def turn_spans(turns: list[Turn], render: Render) -> tuple[str, list[Span]]:
    """Render the first turn, the first two, and so on, and locate what each turn added.

    A turn starts where the new output leaves the one before. When that is not
    at its end, the template has rewritten history: ``rewrites`` is set and
    earlier spans may not hold. The text is found by rendering the turn with a
    mark in its place; a template that changes or drops the text gets an empty text span.
    """
    before, spans = "", []
    for n, (role, _) in enumerate(turns, 1):
        now = render(turns[:n])
        start, rewrites = len(before), not now.startswith(before)
        if rewrites:
            start = next((i for i, (a, b) in enumerate(zip(before, now)) if a != b), min(len(before), len(now)))
        probe = render([*turns[:n - 1], (role, MARK)])
        at = probe.find(MARK, start)
        tail = len(probe) - at - len(MARK)
        if at >= start and now.startswith(probe[:at]) and len(now) - tail >= at and now.endswith(probe[at + len(MARK):]):
            spans.append(Span(start, len(now), at, len(now) - tail, rewrites))
        else:
            spans.append(Span(start, len(now), len(now), len(now), rewrites))
        before = now
    return before, spans


SPANS = "array<struct<role: string, start: long, end: long, text_start: long, text_end: long, rewrites: boolean>>"


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", render: Render = marked_turns) -> DataFrame:
    """Format every conversation: (conversation, ``formatted``, ``spans``).

    Turns come in the order of ``turn``; turns that tie are ordered by role and
    text, nulls first, and repeated rows are turns of their own. Null roles and
    texts count as empty. ``spans`` has one entry per turn; train on the text spans
    of the assistant's. Conversations with a null id form one conversation. An
    empty table gives no rows, other columns are not read.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("turn"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            formatted, spans = [], []
            for rows in batch["turns"].to_pylist():
                turns = [(x["role"] or "", x["text"] or "") for x in rows]
                out, found = turn_spans(turns, render)
                formatted.append(out)
                spans.append([{"role": r, **vars(s)} for (r, _), s in zip(turns, found)])
            kind = pa.list_(pa.struct([("role", pa.string()), *((k, pa.int64()) for k in ("start", "end", "text_start", "text_end")), ("rewrites", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(formatted, pa.string()), pa.array(spans, kind)], names=["id", "formatted", "spans"])

    id_type = turns.schema[conversation].dataType.simpleString()
    return (whole.select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
            .transform(map_arrow, run, f"id {id_type}, formatted string, spans {SPANS}").withColumnRenamed("id", conversation))


def training_digests(chats: DataFrame, conversation: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """Digests of what ``format_chats`` made with its default template, from its output alone.

    Per conversation: ``n_turns`` and ``turns_sha256`` of all turns (role, newline,
    text, newline), ``loss_chars`` and ``loss_sha256`` of the texts to train on, and
    ``formatted_chars``. Equal digests before and after a move of the data show
    that no turn and no part of the loss mask was lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for formatted, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist()):
                turns = read_turns(formatted)
                loss = "".join(unescape(formatted[s["text_start"]:s["text_end"]]) for s in spans if s["role"] == trained_role)
                rows.append((len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                             len(loss), sha256(loss.encode()).hexdigest(), len(formatted)))
            columns = [pa.array(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=["id", *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = chats.schema[conversation].dataType.simpleString()
    return chats.select(F.col(conversation).alias("id"), "formatted", "spans").transform(map_arrow, run, f"id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumnRenamed("id", conversation)
