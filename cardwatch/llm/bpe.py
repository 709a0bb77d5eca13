"""Byte-pair encoding as a stream: tokens leave as soon as no later byte can change them."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import Memory, map_arrow, pack_ids, share_file, slices

# How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
# A text is encoded in parts of about PART_CHARS characters; no word goes over a space that follows a non-space.
PART_CHARS = 1 << 16
PART_END = regex.compile(r"(?<=\P{White_Space}) ")
# The rank of a merge that never comes.
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Streaming encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec, letters = json.loads(tokenizer_json), byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(merges)}
        # A token still to come starts at most this many bytes before its end,
        # so nothing older than the ends within this lookahead can matter.
        self.lookahead = max(map(len, self.ids))
        self.marks = regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")") if self.special else None
        self.stays = Memory(self._stays)
        self.word_ids = Memory(lambda word: pack_ids(list(self.encode_word(word.encode()))))
        # What stands at a token's left and right edge while it is merged from
        # bytes: (part, the rank of the merge that takes it up), outermost last.
        self.left_edge = {bytes([b]): [(bytes([b]), NEVER)] for b in range(256)}
        self.right_edge = dict(self.left_edge)
        for (a, b), rank in self.ranks.items():
            for edges, part in ((self.left_edge, a), (self.right_edge, b)):
                inner = edges[part]
                edges.setdefault(a + b, [*inner[:-1], (part, rank), (a + b, NEVER)])

    def _stays(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging the joined bytes of two tokens gives the two tokens again.

        Follows the parts that meet at the border while both sides are merged, and
        looks for a merge across it that comes first. Of equal ranks the leftmost goes first.
        """
        a, b, i, j = self.right_edge[pair[0]], self.left_edge[pair[1]], 0, 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_taken and rank <= y_taken and rank != NEVER:
                return False
            if x_taken == y_taken == NEVER:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> Iterator[int]:
        """Ids of one word of any length, holding no more than the bytes still open.

        Exactly one token can end at each byte: one that merging leaves as it is
        next to the token before it. Every end so leads back to earlier ends.
        Where all ends within the lookahead lead back through one point, no
        later byte can change the tokens before it, and they leave.
        """
        last: dict[int, bytes | None] = {0: None}
        stable, at = 0, 2 * self.lookahead
        while at < len(word):
            ends = range(at - self.lookahead + 1, at + 1)
            for end in ends:
                self._last_token(word, end, stable, last)
            meet = self._meeting_point(last, ends)
            yield from self._tokens(last, stable, meet)
            last = {e: t for e, t in last.items() if e >= meet}
            stable = meet
            at += self.lookahead
        self._last_token(word, len(word), stable, last)
        yield from self._tokens(last, stable, len(word))

    def _last_token(self, word: bytes, end: int, stable: int, last: dict[int, bytes | None]) -> bytes | None:
        """The token that ends at ``end``; looks up, and notes in ``last``, only the earlier ends that it needs."""
        if end in last:
            return last[end]
        ids, stays = self.ids, self.stays
        for start in range(max(stable, end - self.lookahead), end):
            token = word[start:end]
            if token in ids:
                before = last[start] if start in last else self._last_token(word, start, stable, last)
                if before is None or stays[before, token]:
                    last[end] = token
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    @staticmethod
    def _meeting_point(last: dict[int, bytes], ends: range) -> int:
        """The latest end through which all of ``ends`` lead back."""
        open_ends = set(ends)
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - len(last[end]))
        return open_ends.pop()

    def _tokens(self, last: dict[int, bytes], start: int, end: int) -> list[int]:
        found = []
        while end > start:
            found.append(self.ids[last[end]])
            end -= len(last[end])
        return found[::-1]

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text as little-endian unsigned 32-bit bytes, part by part. Special strings become their token."""
        for piece in self.marks.split(text) if self.marks else [text]:
            if piece in self.special:
                yield pack_ids([self.special[piece]])
                continue
            start = 0
            while start < len(piece):
                cut = PART_END.search(piece, start + PART_CHARS)
                end = cut.start() if cut else len(piece)
                yield b"".join(map(self.word_ids.__getitem__, WORDS.findall(piece, start, end)))
                start = end

    def decode(self, ids: Iterator[bytes]) -> Iterator[str]:
        """Text of a stream of ids; a character leaves once its last byte is there, wrong bytes become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(part, "<u4").tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """One encoder per tokenizer and Python worker, so that what it remembers outlives a task."""
    return ByteBpe(tokenizer_json)


def _map_column(rows: DataFrame, tokenizer_path: str, source: str, target: str, kind: str, change: Callable) -> DataFrame:
    """``rows`` with ``target`` computed from ``source`` by ``change(encoder, value)``."""
    shared = share_file(rows.sparkSession, tokenizer_path)
    kept = [c for c in rows.columns if c != target]
    position = rows.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(shared.value)
        for batch in slices(batches):
            made = [change(encoder, x) for x in batch.column(position).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(made, pa.binary() if kind == "binary" else pa.string())],
                                             names=[*kept, target])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept), f"`{target}` {kind}"])
    return rows.transform(map_arrow, run, schema)


def encode_texts(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: the id and ``ids``, little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids. Rows that repeat are encoded each; an empty
    table gives no rows; other columns are not read.
    """
    rows = documents.select(id_column, F.col(text_column).alias("_text"))
    return _map_column(rows, tokenizer_path, "_text", "ids", "binary",
                       lambda encoder, text: b"".join(encoder.encode(text or ""))).drop("_text")


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids that ``encode_texts`` makes; null ids give an empty text."""
    return _map_column(encoded, tokenizer_path, ids_column, "decoded", "string",
                       lambda encoder, ids: "".join(encoder.decode(iter([ids or b""]))))
