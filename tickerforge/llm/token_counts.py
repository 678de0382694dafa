"""Token counts of byte-level BPE by merging whole arrays of pre-tokens at once."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame

from tickerforge.llm.common import measure_texts

CACHED_PIECES = 400_000
# How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceCounter:
    """Counts the symbols that are left of each pre-token once no pair can merge."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.first = np.array([vocabulary[letters[b]] for b in range(256)])
        self.base = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token, all held in one ragged array.

        In each round every sequence merges its pair of lowest rank, wherever
        the pair stands in it; sequences without a pair to merge drop out.
        """
        counts = np.array([len(p) for p in pieces])
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            live = lowest < NO_RANK
            merge = live & (rank == lowest)
            # In a run such as aaa the pairs overlap: only every other one merges.
            place = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), place, 0))
            merge &= (place - run_start) % 2 == 0
            gone = np.append(False, merge[:-1])
            symbols = np.where(merge, self.merged[np.where(merge, rank, 0)], symbols)
            counts -= np.bincount(owner[gone], minlength=len(counts))
            stay = live & ~gone
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def __call__(self, texts: list[bytes]) -> list[int]:
        """Tokens of each whole text; a special token's string inside a text counts as that token."""
        cut = []
        extra = []
        for raw in texts:
            text = raw.decode("utf-8", "replace")
            parts = self.special.split(text) if self.special else [text]
            cut.append([p for part in parts for p in PRE_TOKEN.findall(part)])
            extra.append(len(parts) - 1)
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge([p.encode() for p in new]).tolist()))
        look = self.known.__getitem__
        return [sum(map(look, pieces)) + more for pieces, more in zip(cut, extra)]


@lru_cache(maxsize=2)
def piece_counter(definition: str) -> PieceCounter:
    """One for each Python worker, which keeps its pre-tokens from task to task."""
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[Column | str]) -> DataFrame:
    """The columns ``keep`` and n_tokens: the tokens of each whole text, 0 for null or empty text.

    ``tokenizer_file`` is a byte-level BPE definition in the JSON format of
    the tokenizers library. No begin or end tokens are added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def start():
        count = piece_counter(definition)
        return lambda texts: ((n,) for n in count(texts))

    return measure_texts(docs, keep, "n_tokens long", start)
