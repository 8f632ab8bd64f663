"""Passages that occur more than once in a corpus, by a compacted de Bruijn graph of its words.

A window of ``window`` words is repeated if the same words also occur earlier.
Sending every window through a shuffle would cost several times the corpus, so
most of the work is done on the edges of a sparse graph:

1. *Edges* are runs of half a window and one word whose smallest word, by its hash,
   comes first or last.  That hangs on the words alone, so equal windows hold equal
   edges, and every window holds at least one.
2. An edge that has the same words before and after it wherever it occurs does not
   branch.  Chains of such edges are *paths*: a window on a path occurs wherever its
   edges do.  The edges found in several documents are joined back to these, which
   compacts them to paths and decides all windows there, as well as all that hold
   an edge of one document only.
3. Windows at branches are left, where a shared passage begins or ends.  They are
   looked up by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

#: An odd base for the hashes of sequences modulo 2**64, and odd factors that mix bits.
BASE, MIX, OTHER_MIX = 0x5851F42D4C957F2D, 0x9FB21C651E98DF25, 0xBF58476D1CE4E5B9
#: Texts are read in slices of about this many bytes.
SLICE_BYTES = 4_000_000
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray, factor: int = MIX) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that makes every bit depend on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


class RunHashes:
    """Hashes of runs of a sequence of 64-bit numbers, by a polynomial modulo 2**64."""

    up = down = np.ones(1, np.uint64)  # powers of BASE and of its inverse, shared by all sequences

    def __init__(self, values: np.ndarray):
        if len(values) >= len(self.up):
            fill = lambda base: np.cumprod(np.append(np.uint64(1), np.full(2 * len(values), base, np.uint64)))
            RunHashes.up, RunHashes.down = fill(BASE), fill(pow(BASE, -1, 2**64))
        self.sums = np.append(np.uint64(0), np.cumsum(values * self.up[:len(values)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each run from ``start`` to before ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:len(values) - step], values[step:])
        have += step
    return values


class Words:
    """The words of some texts one after the other, with their windows and edges.

    ``at`` holds the first word of each window, ``doc`` the text of each word and
    ``edge`` the first word of each edge.
    """

    def __init__(self, texts: pa.Array, window: int):
        texts = texts.fill_null("")
        data = np.frombuffer("\n".join(texts.to_pylist()).encode(), np.uint8)
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        inside = np.concatenate([[False], ~WHITE[data], [False]])
        changes = np.flatnonzero(inside[1:] != inside[:-1])
        first, past = changes[::2], changes[1::2]
        self.hashes = RunHashes(mixed(data.astype(np.uint64) + np.uint64(1))).of(first, past)
        self.doc = np.searchsorted(text_ends, first, side="right")
        self.ends = np.searchsorted(first, text_ends)
        self.starts = np.append(0, self.ends[:-1])
        self.runs, self.window, self.edge_words = RunHashes(self.hashes), window, window // 2 + 1
        self.at = self._whole(np.arange(len(first)), window)
        least = least_of(self.hashes, self.edge_words)
        at_an_end = (self.hashes[:len(least)] == least) | (self.hashes[len(self.hashes) - len(least):] == least)
        self.edge = self._whole(np.flatnonzero(at_an_end), self.edge_words)

    def _whole(self, places: np.ndarray, words: int) -> np.ndarray:
        """The places from which ``words`` words follow in the same text."""
        return places[places + words <= self.ends[self.doc[places]]]

    def edge_keys(self) -> np.ndarray:
        return self.runs.of(self.edge, self.edge + self.edge_words).view(np.int64)

    def contexts(self) -> np.ndarray:
        """For each edge the hash of the words from the edge before it to the end of the edge after it."""
        doc = self.doc[self.edge]
        first, last = np.diff(doc, prepend=-1) != 0, np.diff(doc, append=-1) != 0
        start = np.where(first, self.starts[doc], np.roll(self.edge, 1))
        end = np.where(last, self.ends[doc], np.roll(self.edge, -1) + self.edge_words)
        place = 4 * (self.edge - start) + 2 * first + last
        return mixed(self.runs.of(start, end) + mixed(place.astype(np.uint64))).view(np.int64)

    def window_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each window's words."""
        other = RunHashes(mixed(self.hashes, OTHER_MIX))
        return (self.runs.of(self.at, self.at + self.window).view(np.int64),
                other.of(self.at, self.at + self.window).view(np.int64))


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each have about ``SLICE_BYTES``; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(sizes))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def edges_of(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, edge, context`` for every edge of every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = Words(batch.column(1), window)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(words.doc[words.edge])), pa.array(words.edge_keys()), pa.array(words.contexts())],
                names=["doc_id", "edge", "context"])
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(find, "doc_id bigint, edge bigint, context bigint")


def judged_windows(words: Words, ids: np.ndarray, shared: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur in an earlier document, and which are undecided.

    ``shared`` tells of edges found in several documents: the ``first`` of them, and whether the edge ``branches``.
    """
    edges, which = np.unique(shared.field("edge").to_numpy(), return_index=True)
    if not len(edges):
        return np.zeros(len(words.at), bool), np.zeros(len(words.at), bool)
    keys = words.edge_keys()
    place = np.minimum(np.searchsorted(edges, keys), len(edges) - 1)
    alone, which = edges[place] != keys, which[place]
    branches = alone | shared.field("branches").to_numpy(zero_copy_only=False)[which]
    earlier = shared.field("first").to_numpy()[which] < ids[words.doc[words.edge]]

    # A window's edges are those from `first` to before `past`.
    first = np.searchsorted(words.edge, words.at)
    past = np.searchsorted(words.edge, words.at + words.window - words.edge_words, side="right")
    number = lambda flags, start, end: np.append(0, np.cumsum(flags))[[end, start]]
    none = lambda flags, start, end: np.subtract(*number(flags, start, end)) == 0
    # An edge that does not branch vouches for the words up to the far ends of its neighbours.
    # So the first and last edge may branch where they begin and end the window.
    start = first + (branches[first] & (words.edge[first] == words.at))
    end = past - (branches[past - 1] & (words.edge[past - 1] + words.edge_words == words.at + words.window))
    on_path = (start < end) & none(branches, start, np.maximum(start, end))
    elsewhere = none(alone, first, past)
    return elsewhere & on_path & earlier[np.minimum(start, len(keys) - 1)], elsewhere & ~on_path


def lists_of(values: list[np.ndarray], names: list[str], doc: np.ndarray, docs: int) -> pa.ListArray:
    """A list of structs for each of ``docs`` documents; ``doc`` tells where each value belongs."""
    offsets = np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(part) for part in values], names))


def windows_of(docs: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, spans, open`` of documents that may repeat something.

    ``spans`` covers the windows known to be repeated, by word numbers, and ``open`` has the hashes of those at branches.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            words, size = Words(batch.column(2), window), batch.num_rows
            repeated, undecided = judged_windows(words, batch.column(0).to_numpy(), batch.column(3).flatten())
            key, other = words.window_keys()
            doc = words.doc[words.at]
            place = (words.at - words.starts[doc]).astype(np.int32)
            order = np.lexsort((words.at, key, doc))
            copies = order[1:][(np.diff(key[order]) == 0) & (np.diff(doc[order]) == 0)]  # later in the same document
            repeated[copies], undecided[copies] = True, False
            begins = repeated & ~np.append(False, repeated[:-1] & (np.diff(words.at) == 1))
            finishes = repeated & ~np.append(repeated[1:] & (np.diff(words.at) == 1), False)
            spans = lists_of([place[begins], place[finishes] + np.int32(window)], ["start", "end"], doc[begins], size)
            left = lists_of([place[undecided], key[undecided], other[undecided]], ["at", "key", "other"], doc[undecided], size)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans, left], names=["doc_id", "version", "spans", "open"])
    judged = (docs.where("doc_id is not null").select("doc_id", F.hash("text").alias("version"), "text").join(marks, "doc_id", "left")
              .withColumn("marks", F.coalesce("marks", F.array())).mapInArrow(judge, (
                  "doc_id bigint, version int, spans array<struct<start:int,end:int>>, open array<struct<at:int,key:bigint,other:bigint>>")))
    return judged.where("size(spans) > 0 or size(open) > 0")


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, version, spans``: the words of each document that repeated windows cover, as ranges of word numbers.

    A window of words is repeated if its words also start earlier: in a document
    with a smaller ``doc_id``, or before it in the same one.  Words are what white
    space separates.  ``version`` is the hash of the text, which tells apart texts that share an
    id; neither of these comes before the other.  Documents that repeat nothing have no row, nor have those
    without an id or with fewer words than a window.
    """
    found = edges_of(docs, window)
    shared = saved(found.groupBy("edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                             (F.min("context") != F.max("context")).alias("branches"))
                   .where("first < last").drop("last"), "shared_edges")
    marks = (found.select("doc_id", "edge").join(shared, "edge").groupBy("doc_id")
             .agg(F.collect_list(F.struct("edge", "first", "branches")).alias("marks")))
    judged = saved(windows_of(docs, marks, window), "judged_windows")

    at_branches = judged.select("doc_id", "version", F.inline("open"))
    first = saved(at_branches.groupBy("key", "other").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where("first < last").drop("last"), "shared_windows")
    later = at_branches.join(first, ["key", "other"]).where("first < doc_id").select(
        "doc_id", "version", F.col("at").alias("start"), (F.col("at") + window).alias("end"))
    return (judged.select("doc_id", "version", F.inline("spans")).unionByName(later)
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def without_spans(text: Column, spans: Column) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept``: the words outside all spans, joined by one space."""
    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, spans_of_text in zip(texts, ranges, strict=True):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in spans_of_text.as_py() or ():
                keep[span["start"]:span["end"]] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)], ["n_words", "n_removed", "kept"])
    return cut(text, spans)


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """All documents with a struct ``unrepeated``: the text without its repeated passages (see :func:`without_spans`)."""
    spans = repeated_spans(docs, window).withColumnsRenamed({"doc_id": "_doc", "version": "_version", "spans": "_spans"})
    found = docs.join(spans, (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("_version")), "left")
    return found.select(*docs.columns, without_spans(F.col("text"), F.col("_spans")).alias("unrepeated"))
