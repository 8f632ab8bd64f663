"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

No piece of the vocabulary goes on past a space into the next word.  So the
count at any place in a text is the count up to the word that holds it plus the
count of that word's first characters, and equal words are counted once.

Inside a word the counts of all prefixes come from the library, which encodes
each distinct one once.  A word of over ``LONG_WORD`` characters would have too
many: there the encoding of the first ``i`` characters ends in exactly one
piece, and without it is the encoding of a shorter prefix, so the count is one
more than where that piece begins.  A piece can follow another if the two,
encoded together, stay as they are.

The table holds one signed byte per character: by how much the count changes
there.  With it, truncation and budget questions need no further encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, batched, chain, pairwise
from operator import sub

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
LONG_WORD = 64
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


def changes(counts: list[int]) -> bytes:
    return array("b", map(sub, counts[1:], counts)).tobytes()


class Pieces:
    """Byte-pair encoding by the model's pieces, for words of any length."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        special = model.is_control, model.is_unknown, model.is_byte, model.is_unused
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                       if not any(kind(i) for kind in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that span a space, so words are not independent")
        self.longest = max(map(len, self.scores), default=1)
        self.reached = {piece for piece in self.scores if self.merged(list(piece)) == [piece]}

    def merged(self, parts: list[str]) -> list[str]:
        """Join the neighbours with the best score, the leftmost first, until none is left."""
        while True:
            joined = [self.scores.get(left + right, -np.inf) for left, right in pairwise(parts)]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return parts
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def prefix_counts(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... characters of ``word``, which begins with a space."""
        counts, last, follows = [0], [""], {}
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece not in self.reached:
                    continue
                pair = last[start], piece
                if start and pair not in follows:
                    follows[pair] = self.merged(list(last[start] + piece)) == [last[start], piece]
                if not start or follows[pair]:
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # no piece has this character: it is written as its bytes
                counts.append(counts[end - 1] + len(word[end - 1].encode()))
                last.append(word[end - 1])
        return counts


class PrefixCounter:
    """Tables of changes for texts.  ``most`` bounds how many distinct words are remembered."""

    def __init__(self, model: bytes, most: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most, self.words = most, {}

    @cached_property
    def pieces(self) -> Pieces:
        return Pieces(self.model)

    def learn(self, words: set[str]) -> None:
        """Count all prefixes of new words; the words come without the space before them."""
        short = [word for word in words if len(word) <= LONG_WORD]
        parts = set(chain.from_iterable(map(accumulate, short)))
        counts = {}
        for some in batched(parts, 500):  # few lists at a time, or Python searches them all for garbage
            counts.update(zip(some, map(len, self.model.encode(list(some), num_threads=1)), strict=True))
        for word in short:
            self.words[word] = changes([0, 1, *map(counts.__getitem__, accumulate(word))])
        for word in words.difference(short):
            self.words[word] = changes(self.pieces.prefix_counts(SPACE + word))

    def tables(self, texts: list[str]) -> list[bytes]:
        """The changes for each text; the first byte is for the space that the model puts before a text."""
        split = []
        for text in texts:
            spaced = SPACE + text.replace(" ", SPACE)
            words = spaced.split(SPACE)[1:]
            if "" in words:  # several spaces in a row, or one at an end
                words = [chunk[1:] for chunk in CHUNK.findall(spaced)]
            split.append(words if text else [])
        if len(self.words) > self.most:
            self.words = {}
        self.learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def prefix_counts(text: Column, model: bytes) -> Column:
    """A struct of ``n_tokens``, the count of the whole text, and ``changes``, the table for all prefixes.

    ``model`` is the content of a SentencePiece BPE model file.  Counts are those
    of the library without added begin or end tokens; special strings in a text
    are ordinary text.  A null text counts as empty and has no tokens.
    """
    @F.pandas_udf("n_tokens bigint, changes binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model)
        for texts in batches:
            tables = [table for some in batched(texts.fillna(""), 1000) for table in counter.tables(list(some))]
            yield pd.DataFrame({"n_tokens": [int(np.frombuffer(x, np.int8).sum(dtype=np.int64)) for x in tables],
                                "changes": tables})
    return count(text)


def counts_at(table: bytes) -> np.ndarray:
    """Token counts of the first 0, 1, 2, ... characters, from a text's table."""
    counts = np.cumsum(np.frombuffer(table, np.int8), dtype=np.int64)
    if not len(counts):
        return np.zeros(1, np.int64)
    counts[0] = 0  # nothing is encoded before the first character
    return counts


def longest_prefix(table: Column, budget: int) -> Column:
    """How many of a text's first characters can be kept so that they encode to ``budget`` tokens at most."""
    @F.pandas_udf("bigint")
    def keep(tables: pd.Series) -> pd.Series:
        return pd.Series([int(np.flatnonzero(counts_at(x) <= budget)[-1]) for x in tables])
    return keep(table)
