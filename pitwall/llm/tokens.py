"""Tokenizing with a memory for words.

The tokenizer used here drops white space and splits a text into runs of
letters, single digits and runs of other signs before it looks for tokens, so
a text's tokens are those of its runs in order.  Most runs of a corpus repeat,
and a worker remembers the tokens of those it has seen.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Bytes that a worker remembers runs in, and what one takes besides its text; other runs are encoded each time.
MEMORY = 64 << 20
ENTRY = 180

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII signs without the apostrophe, which can begin a contraction, and "<", which can begin a special token.
_SIGNS = r"!-&(-/:;=-@\[-`{-~"
_LETTER_RUN = re.compile(f"[{_LETTERS}]+")
_PLAIN = re.compile(f"[{_LETTERS}0-9{_SIGNS} \n\t]*")
_RUNS = re.compile(f"[{_LETTERS}]+|[0-9]|[{_SIGNS}]+")
_RUNS_AND_GAPS = re.compile(f"[{_LETTERS}]+|[0-9]|[{_SIGNS}]+|[ \n\t]+")
#: In texts with other characters: a gap that no token spans.
_GAP = re.compile(r"(?<=\S)(?= \S)")


class _Memory(dict):
    """Run of text to what ``encode`` makes of it, for the first runs that fit in ``MEMORY``."""

    def __init__(self, encode) -> None:
        self.encode, self.left = encode, MEMORY

    def __missing__(self, run: str) -> bytes:
        made = self.encode(run)
        size = ENTRY + len(run) + len(made)
        if size <= self.left:
            self.left -= size
            self[run] = made
        return made


class WordEncoder:
    """Encodes whole texts with the tokenizer described by the JSON ``definition``."""

    _made: dict[str, WordEncoder] = {}

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.tokenizer = tokenizer
        # A run of letters needs none of the tokenizer's splitting: its lower-case
        # letters, spelt as the model spells bytes, go straight to the model.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        spelling = {ord(c): spell(c.lower())[0][0] for c in map(chr, range(256)) if _LETTER_RUN.fullmatch(c)}
        tokenize = tokenizer.model.tokenize

        def encode(run: str) -> bytes:
            if _LETTER_RUN.fullmatch(run):
                ids = [t.id for t in tokenize(run.translate(spelling))]
            else:
                ids = tokenizer.encode(run, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()

        self.ids = _Memory(encode)
        self.starts = _Memory(
            lambda run: np.array(
                [a for a, _ in tokenizer.encode(run, add_special_tokens=False).offsets], "<i4"
            ).tobytes()
        )

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The worker's encoder for this definition, made on first use."""
        if definition not in cls._made:
            cls._made[definition] = cls(definition)
        return cls._made[definition]

    def token_ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        runs = _RUNS.findall(text) if _PLAIN.fullmatch(text) else _GAP.split(text)
        return b"".join(map(self.ids.__getitem__, runs))

    def token_starts(self, text: str) -> np.ndarray:
        """The position in ``text`` of each token's first character."""
        runs = _RUNS_AND_GAPS.findall(text) if _PLAIN.fullmatch(text) else _GAP.split(text)
        found = list(map(self.starts.__getitem__, runs))
        ends = np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs)))
        places = np.concatenate(([0], ends[:-1])) if runs else ends
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<i4") + np.repeat(places, counts)


def read_definition(path: str) -> str:
    """A tokenizer file's text, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
