"""Subword ids of whole texts, tokenizing each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

from cardwatch.llm.bpe import byte_letters
from cardwatch.llm.common import Memory, pack_ids

# Letters of ASCII and Latin-1, then ASCII punctuation but for the apostrophe, which can start an ending like 's.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordIds:
    """Ids of words as little-endian unsigned 32-bit bytes, for a tokenizer that ignores case and white space.

    Such a tokenizer never joins or changes anything across ASCII white space,
    so a text's ids are those of its words in turn. Nor does it join letters
    with the punctuation after them: a word of common letters and punctuation goes
    to the merge model in these two parts, any other to the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        letter = {byte: letter for letter, byte in byte_letters().items()}
        self.accented = {code: "".join(letter[b] for b in chr(code).encode()) for code in range(0xC0, 0x100)}
        self.words = Memory(self._word)
        self.parts = Memory(self._part)

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.translate(self.accented)
        return pack_ids([t.id for t in self.model.tokenize(letters)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        simple = SIMPLE_WORD.fullmatch(text)
        if not simple:
            return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        letters, marks = simple.groups()
        return self.parts[letters.lower()] + self.parts[marks] if marks else self.parts[letters.lower()]

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        return list(map(self.words.__getitem__, words))

    def of_text(self, text: bytes) -> bytes:
        """The ids of a whole UTF-8 text."""
        return b"".join(self.of_words(text.split()))


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """One encoder per tokenizer and Python worker, so that its memory outlives a task."""
    return WordIds(tokenizer_json)
