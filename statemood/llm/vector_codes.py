"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Finding the nearest entry costs little, since most entries are out of the
question for a whole neighbourhood.  Space is divided into coarse grid cells.
The first time that a part falls into a cell, the cell's box is compared with all
entries: one that is farther from the box's nearest point than another is from its
farthest can't be the nearest for anything inside.  The entries left are remembered
under the cell, and only they are compared exactly with the parts that fall into it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many cells a task remembers for each part before it starts afresh.
MOST_CELLS = 50_000


class NearestEntry:
    """The nearest entry of one codebook (rows of integers) for parts of vectors."""

    def __init__(self, book: np.ndarray):
        self.book = book
        spread = (book.max(axis=0) - book.min(axis=0)).max(initial=0)
        self.side = max(1, int(spread) // 6)
        self.cells, self.near = {}, np.zeros((0, len(book)), bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry whether the entry can be nearest to a point of the cell."""
        low = cells[:, None] * self.side
        high = low + self.side - 1
        least = (np.maximum(0, np.maximum(low - self.book, self.book - high)) ** 2).sum(axis=2)
        most = (np.maximum(abs(self.book - low), abs(self.book - high)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def cell_numbers(self, parts: np.ndarray) -> np.ndarray:
        """The row of ``near`` for each part's cell; new cells are added."""
        if len(self.cells) > MOST_CELLS:
            self.cells, self.near = {}, self.near[:0]
        cells = np.ascontiguousarray(parts // self.side)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel()
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        names = [key.tobytes() for key in distinct]
        new = [i for i, name in enumerate(names) if name not in self.cells]
        for some in range(0, len(new), 1000):
            part = new[some:some + 1000]
            self.cells.update((names[i], len(self.near) + n) for n, i in enumerate(part))
            self.near = np.concatenate([self.near, self.undominated(cells[first[part]])])
        return np.array([self.cells[name] for name in names])[which]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest entry of each part; ties go to the lower number."""
        numbers = self.cell_numbers(parts)  # this may add rows to `near`
        row, entry = np.nonzero(self.near[numbers])
        distances = ((parts[row] - self.book[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(distances, starts)
        lowest = np.minimum.reduceat(np.where(distances == least[row], entry, len(self.book)), starts)
        return lowest, least


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix; shorter ones end in zeros."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def nearest_entries(vectors: np.ndarray, finders: list[NearestEntry]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, a column for each part."""
    width = vectors.shape[1] // len(finders)
    found = [finder.find(vectors[:, i * width:(i + 1) * width]) for i, finder in enumerate(finders)]
    return np.stack([code for code, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def padded_size(vectors: DataFrame, parts: int) -> int:
    """The length of the longest vector, raised to a multiple of ``parts``."""
    return -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts) * parts


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in books]
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows = rows_of(batch.column(0), parts * width)
            if len(rows):
                codes, _ = nearest_entries(rows, finders)
                cells = rows.reshape(len(rows), parts, width)
                np.add.at(totals, (np.arange(parts), codes), np.concatenate([cells, np.ones_like(cells[:, :, :1])], axis=2))
        part, entry = np.nonzero(totals[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
                                          pa.array([*totals[part, entry]], pa.list_(pa.int64()))], names=["part", "entry", "sums"])
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"sum_{i}") for i in range(width + 1)]
    found = (vectors.select("vector").mapInArrow(add_up, "part int, entry int, sums array<bigint>")
             .groupBy("part", "entry").agg(*sums).collect())  # a row per entry of the codebooks
    books = books.copy()
    for part, entry, *totals, count in found:
        books[part, entry] = [total // count for total in totals]
    return books


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for :func:`encoded`: an array of ``parts`` x ``entries`` x width, fitted on all vectors.

    ``vectors`` has ``id`` and ``vector`` (integers within 2**28, so that squared
    distances are exact).  Those with the smallest ids are the first entries;
    fewer vectors give fewer entries.  Rows without a vector take no part, and a
    vector shorter than the longest one counts as if it ended in zeros.
    """
    vectors = vectors.where("vector is not null")
    size = padded_size(vectors, parts)
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    start = rows_of(pa.array([row["vector"] for row in first], pa.list_(pa.int64())), size)
    books = start.reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if size else 0):
        books = refined(vectors, books)
    return books


def encoded(vector: Column, books: np.ndarray) -> Column:
    """A struct of ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what they stand for.

    A null vector has neither.
    """
    parts, entries, width = books.shape
    names = np.array([f"{i:0{max(2, len(f'{entries - 1:x}'))}x}" for i in range(entries)])

    @F.arrow_udf("code string, error bigint")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = [NearestEntry(book) for book in books]
        for batch in batches:
            missing = batch.is_null().to_numpy(zero_copy_only=False)
            codes, distances = nearest_entries(rows_of(batch, parts * width), finders)
            yield pa.StructArray.from_arrays([pa.array(["".join(code) for code in names[codes]], pa.string(), mask=missing),
                                              pa.array(distances.sum(axis=1), pa.int64(), mask=missing)], ["code", "error"])
    return assign(vector)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
