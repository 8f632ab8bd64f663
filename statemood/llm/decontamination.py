"""Find benchmark passages in documents, also with small edits.

If a passage of ``m`` characters occurs with at most ``k`` edits, then at least
``m + 1 - q - k * q`` of its q-grams occur unchanged, and all of them near one
diagonal (place in the document less place in the passage).  So shared q-grams
are counted in overlapping bands of diagonals; a region that reaches this bound
is aligned with the passage inside its band, which gives the exact edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAK = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def normalized(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash for the q-gram at each place; q is a power of two."""
    hashes, width, factor = codes.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while width < q:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % 2**64, 2 * width
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def align(passage: np.ndarray, text: np.ndarray, low: int, width: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where this part ends.

    Only diagonals from ``low`` on, ``width`` of them, are looked at.  It ends
    early once all of them need more than ``most`` edits.
    """
    outside = np.uint32(0xFFFFFFFF)
    padded = np.concatenate([np.full(max(0, -low), outside), text[max(0, low):],
                             np.full(len(passage) + width, outside)])
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, code in enumerate(passage):
        with_deletion = np.append(costs[1:], len(passage)) + 1
        best = np.minimum(costs + (padded[i:i + width] != code), with_deletion)
        costs = np.minimum.accumulate(best - steps) + steps
        if i % 8 == 7 and costs.min() > most:
            break
    at = int(np.argmin(costs))
    return int(costs[at]), low + at + len(passage)


def longest_q(size: int, edits: int, most: int = 8) -> int:
    """The largest power of two that leaves a passage at least one whole q-gram, wherever its edits are."""
    q = most
    while q > 1 and size + 1 - q - edits * q < 1:
        q //= 2
    return q


class PassageIndex:
    """The q-grams of passages that share one ``q``, and the search for these passages in a text."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edit_share: float, q: int):
        self.q, self.items = q, items
        sizes = np.array([len(codes) for _, codes in self.items], np.int64)
        self.budgets = (edit_share * sizes).astype(np.int64)
        self.least = sizes + 1 - q - self.budgets * q
        hashes = [qgram_hashes(codes, q) for _, codes in self.items]
        all_hashes = np.concatenate(hashes)
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.item_of = np.repeat(np.arange(len(self.items)), [len(x) for x in hashes][:len(self.items)])[order]
        self.place_of = np.concatenate([np.arange(len(x)) for x in hashes])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Item and first diagonal of each band whose shared q-grams reach the bound."""
        hashes = qgram_hashes(codes, self.q)
        places = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        first = np.searchsorted(self.hashes, hashes[places], "left")
        shared = np.searchsorted(self.hashes, hashes[places], "right") - first
        if not shared.any():
            return []
        entry = np.repeat(first - np.cumsum(shared) + shared, shared) + np.arange(shared.sum())
        item = self.item_of[entry]
        diagonal = np.repeat(places, shared) - self.place_of[entry]
        # A band is two steps of budget + 1 diagonals; bands begin at each step.
        step = (diagonal + (1 << 31)) // (self.budgets[item] + 1)
        cells, counts = np.unique((item << 33) + step, return_counts=True)
        following = np.zeros_like(counts)
        following[:-1] = np.where(cells[1:] == cells[:-1] + 1, counts[1:], 0)
        item, step = cells >> 33, cells & ((1 << 33) - 1)
        reach = np.flatnonzero(counts + following >= self.least[item])
        low = step * (self.budgets[item] + 1) - (1 << 31)
        return [(int(item[i]), int(low[i])) for i in reach]

    def leaks(self, codes: np.ndarray) -> list[dict]:
        """The passages in a normalized text, each with its best place and its edits."""
        if len(codes) < self.q:
            return []
        found: dict[int, tuple[int, int, int]] = {}
        for item, low in self.regions(codes):
            passage, budget = self.items[item][1], int(self.budgets[item])
            if item in found and found[item][0] == 0:
                continue
            low, width = low - budget, 4 * budget + 2
            first = max(low, 0)
            at = codes[first:low + width + len(passage)].tobytes().find(passage.tobytes())
            if at >= 0 and at % 4 == 0:
                found[item] = 0, first + at // 4, first + at // 4 + len(passage)
                continue
            edits, end = align(passage, codes, low, width, budget)
            if edits <= budget and (item not in found or edits < found[item][0]):
                back = align(passage[::-1], codes[:end][::-1], -budget, 2 * budget + 1, budget)[1]
                found[item] = edits, end - back, end
        return [{"item_id": self.items[item][0], "start": start, "end": end, "edits": edits}
                for item, (edits, start, end) in sorted(found.items())]


def passage_indexes(items: list[tuple[int, str]], edit_share: float) -> list[PassageIndex]:
    """The passages, grouped by the q that their length allows: short ones need shorter q-grams."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in items:
        codes = code_points(normalized(text))
        if len(codes):
            groups.setdefault(longest_q(len(codes), int(edit_share * len(codes))), []).append((item, codes))
    return [PassageIndex(group, edit_share, q) for q, group in groups.items()]


def find_leaks(text: Column, items: list[tuple[int, str]], edit_share: float = 0.1) -> Column:
    """An array of the passages that ``text`` holds: ``item_id, start, end, edits``.

    Passages of any length are found, with up to ``edit_share`` of their characters
    edited, so those of a few characters only where they occur exactly.  A null text
    holds none, and a passage that is null or blank is in none.  Texts are searched whole.
    """
    @F.pandas_udf(LEAK)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indexes = passage_indexes(items, edit_share)
        for texts in batches:
            codes = (code_points(normalized(value or "")) for value in texts)
            yield pd.Series([[leak for index in indexes for leak in index.leaks(text)] for text in codes])
    return search(text)


def passage_blocks(benchmark: DataFrame, block_bytes: int = 16 << 20) -> list[list[tuple[int, str]]]:
    """The benchmark's ``item_id, text`` in blocks of about ``block_bytes``, each small enough for every task."""
    held = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    size = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    own = lambda n: held.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).distinct().collect()
    return [[(row["item_id"], row["text"]) for row in own(n)] for n in range(blocks)]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """One row for each passage in each document: ``doc_id, item_id, start, end, edits``."""
    parts = [docs.select("doc_id", F.explode(find_leaks(F.col("text"), items, edit_share)).alias("leak"))
             .select("doc_id", "leak.*") for items in passage_blocks(benchmark)]
    empty = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, start int, end int, edits int")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """The documents that hold no benchmark passage, with all of their columns."""
    for items in passage_blocks(benchmark):
        docs = docs.where(F.size(find_leaks(F.col("text"), items, edit_share)) == 0)
    return docs
