"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

1. Each document's distinct shingles give ``MINIMA`` minima.  Bands of minima
   are the buckets in which similar documents meet; of each minimum only the low
   ``BITS`` bits are kept, packed, to estimate a pair's similarity by counting
   bits.  Documents with equal sets are one class from here on.
2. In each bucket all members are compared with one leader.  Pairs whose
   estimate is not clearly too low are confirmed on their full sets.
3. Where a bucket still holds several components, its members are compared with
   each other, in blocks of bounded size, and only pairs across components go on
   to be confirmed.  Sets that differ too much in size can't be similar, so members
   only meet those of their own range of sizes and the next.  A large group of copies thus costs
   a comparison with its leader each, and yet no link that matters is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.llm.components import connected_components
from statemood.llm.scratch import saved

#: Documents with similarity 0.8 miss each other in all bands with probability 8e-6.
BANDS, ROWS = 64, 8
#: Bits kept of each minimum, and minima in all: more than the bands use, for closer estimates.
BITS, MINIMA = 2, 2 * BANDS * ROWS
LONGS = MINIMA // 64
BLOCK = 2048


class Shingles:
    """Hashes of word shingles, by a polynomial over a text's bytes modulo 2**64."""

    def __init__(self, words: int):
        self.words = words
        draw = np.random.default_rng(20)
        self.byte_values = draw.integers(1, 2**63, 256, dtype=np.uint64)
        self.base = 0x5851F42D4C957F2D
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 2 * size
            fill = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])
            self.powers, self.inverses = fill(self.base), fill(pow(self.base, -1, 2**64))

    def distinct(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of the text's shingles; A to Z count as lower case.

        A text with fewer words has its whole sequence as one shingle, and one without words has none.
        """
        found = (text or "").encode("utf-8", "replace").lower().split()
        if not found:
            return np.zeros(0, np.uint64)
        joined = np.frombuffer(b" ".join(found), np.uint8)
        self._grow(len(joined) + 1)
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(self.byte_values[joined] * self.powers[:len(joined)], out=sums[1:])
        spaces = np.flatnonzero(joined == 32)
        starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
        shingles = max(1, len(found) - self.words + 1)
        starts, ends = starts[:shingles], ends[-shingles:]
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0x9FB21C651E98DF25)
        return np.unique(hashes ^ (hashes >> np.uint64(28)))


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of the ``MINIMA`` hash functions ``factor * x + shift`` modulo 2**32."""
    draw = np.random.default_rng(9)
    factors = draw.integers(0, 2**31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, draw.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)


def minima(hashes: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each hash function its smallest value over the set."""
    values, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(least, (values[start:start + 256] * factors + shifts).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from its minima and its number."""
    factors = np.random.default_rng(3).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
    keys = (least[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) * factors).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima as ``BITS * LONGS`` numbers: all lowest bits, then the next."""
    mixed = least ^ (least >> np.uint32(15))
    planes = [(mixed >> np.uint32(bit)) & np.uint32(1) for bit in range(BITS)]
    return np.packbits(np.concatenate(planes).astype(np.uint8)).view(np.int64)


def least_estimate(similarity: float) -> float:
    """Four standard deviations below ``similarity``: the estimate that a pair must reach to be confirmed."""
    chance = 0.5 ** BITS
    equal = chance + (1 - chance) * similarity
    return similarity - 4 * math.sqrt(equal * (1 - equal) / MINIMA) / (1 - chance)


def most_unequal(similarity: float) -> int:
    """How many minima of a pair may differ in their low bits, corrected for those that agree by chance."""
    chance = 0.5 ** BITS
    return math.floor(MINIMA * (1 - chance) * (1 - least_estimate(similarity)))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, bits`` of each document; the last three are null for empty sets."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, functions = Shingles(words), hash_functions()
        for batch in batches:
            sizes, sets, keys, bits = [], [], [], []
            for text in batch.column(1):
                hashes = shingles.distinct(text.as_py())
                least = minima(hashes, *functions) if len(hashes) else None
                sizes.append(len(hashes))
                sets.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(None if least is None else band_keys(least))
                bits.append(None if least is None else packed_bits(least))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "keys", "bits"])
    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_id binary, keys array<bigint>, bits array<bigint>")


def unequal(left: Column, right: Column) -> Column:
    """How many minima differ in their low bits."""
    def differing(i: Column) -> Column:
        differences = [F.get(left, i + plane * LONGS).bitwiseXOR(F.get(right, i + plane * LONGS))
                       for plane in range(BITS)]
        either = differences[0]
        for other in differences[1:]:
            either = either.bitwiseOR(other)
        return F.bit_count(either)
    return F.aggregate(F.sequence(F.lit(0), F.lit(LONGS - 1)), F.lit(0), lambda total, i: total + differing(i))


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have at least this Jaccard similarity."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingles.distinct(text.as_py()).view(np.int64) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])
    involved = saved(pairs.select("a").distinct().union(pairs.select("b").distinct()).distinct()
                     .withColumnRenamed("a", "doc_id"), "compared_docs")
    sets = saved(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi")
                 .mapInArrow(sets_of, "doc_id bigint, shingles array<bigint>"), "shingle_sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    percent = round(100 * similarity)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * either).select("a", "b")


def size_range(size: Column, similarity: float) -> Column:
    """A number for a set's size, such that sets of at least this similarity differ by one at most."""
    width = max(-math.log(similarity), 1e-6) * (1 + 1e-9)
    return F.floor(F.log(size) / width).cast("int")


def compare_members(limit: int, similarity: float):
    """A function for ``mapInPandas``: rows sorted by bucket, range and block in, pairs across components out."""
    def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n_shingles")
        doc, component, size = (rows[name].to_numpy() for name in ("doc_id", "component", "n_shingles"))
        bits = np.stack(rows["bits"].to_numpy()).view(np.uint64).reshape(len(rows), BITS, LONGS)
        keys, band = np.stack(rows["keys"].to_numpy()), int(rows["band"].iloc[0])
        own, leader, upper = (rows[name].to_numpy() for name in ("own", "is_leader", "is_upper"))
        crossing = rows["low"].iloc[0] != rows["high"].iloc[0]
        # Each row meets the rows after it, up to the largest size that can be similar.
        ends = np.searchsorted(size, size / similarity * (1 + 1e-9), side="right")
        found = []
        for start in range(0, len(rows), 64):
            some = slice(start, start + 64)
            later = slice(start, ends[some][-1])
            candidate = np.triu(component[some, None] != component[None, later], 1)
            candidate &= ~(leader[some, None] | leader[None, later]) & ~(upper[some, None] & upper[None, later])
            if crossing:
                candidate &= own[some, None] != own[None, later]
            if not candidate.any():
                continue
            differing = np.bitwise_or.reduce(bits[some, None] ^ bits[None, later], axis=2)
            close = candidate & (np.bitwise_count(differing).sum(axis=2, dtype=np.int64) <= limit)
            a, b = start + np.stack(np.nonzero(close))
            met_before = (keys[a, :band] == keys[b, :band]).any(axis=1)
            found.append(np.stack([doc[a[~met_before]], doc[b[~met_before]]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if rows.empty:
                continue
            group = rows[["bucket", "range", "low", "high"]].to_numpy()
            starts = np.append(0, np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1)
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                yield pairs_of(rows.iloc[start:end])
            held = rows.iloc[starts[-1]:]
        if held is not None and len(held):
            yield pairs_of(held)
    return compare


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct shingles have at least this
    Jaccard similarity; a component is everything linked directly or by way of
    others, named by its smallest ``doc_id``, which alone is ``kept``.  A null,
    empty or blank text has no shingles and no links.  ``doc_id`` tells documents
    apart: rows that repeat an id are one document and get the same component,
    and a row without an id is kept and has no component.  ``similarity`` counts in whole percents.
    """
    similarity = round(similarity, 2)
    limit = most_unequal(similarity)
    signed = saved(signatures(docs, words), "signatures")
    linkable = signed.where("doc_id is not null and set_id is not null")
    classes = saved(linkable.groupBy("set_id").agg(F.min("doc_id").alias("first")), "equal_sets")
    unique = saved(linkable.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "keys", "bits").dropDuplicates(["doc_id"]), "distinct_sets")

    met = unique.select("doc_id", size_range(F.col("n_shingles"), similarity).alias("size"),
                        F.posexplode("keys").alias("band", "bucket"))
    rank = F.struct(F.xxhash64("doc_id", F.col("band") % 2).alias("rank"), F.col("doc_id").alias("leader"))
    buckets = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min(rank)["leader"].alias("leader"))
    members = saved(met.join(buckets.where("members > 1"), "bucket"), "shared_buckets")

    bits = lambda name: unique.select(F.col("doc_id").alias(name), F.col("bits").alias(f"bits_{name}"))
    with_leader = (members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
                   .distinct().join(bits("a"), "a").join(bits("b"), "b")
                   .where(unequal(F.col("bits_a"), F.col("bits_b")) <= limit).select("a", "b"))
    links = saved(confirmed(saved(with_leader, "leader_pairs"), docs, words, similarity), "confirmed_links")

    found = saved(connected_components(links), "components").withColumnRenamed("node", "doc_id")
    # A range holds the sets of its own size number and, as its upper part, those of the next.
    # Members of a large bucket are dealt to several parts, so that no task gets all of them.
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = (members.where("members > 2").join(found, "doc_id", "left")
              .withColumns({"component": F.coalesce("component", "doc_id"), "part": F.pmod(F.xxhash64("doc_id"), parts).cast("int"),
                            "range": F.explode(F.array(F.col("size"), F.col("size") - 1))})
              .withColumn("is_upper", F.col("size") > F.col("range")))
    several = (placed.groupBy("bucket", "range").agg(
        F.max("members").alias("members"), F.count(F.lit(1)).alias("held"),
        ((F.min("component") != F.max("component")) & ~F.every("is_upper")).alias("several"))
        .where("several").select("bucket", "range", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks"),
                                 F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")))
    apart = (placed.join(several, ["bucket", "range", "part"])
             .withColumn("own", F.pmod(F.xxhash64("doc_id", "range"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "bucket", "range", "band", "component", "own", "is_upper",
                     (F.col("doc_id") == F.col("leader")).alias("is_leader"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .join(unique, "doc_id"))
    block = ["bucket", "range", "low", "high"]
    across = (apart.repartition(*block).sortWithinPartitions(*block)
              .mapInPandas(compare_members(limit, similarity), "a bigint, b bigint"))
    more = confirmed(saved(across, "member_pairs"), docs, words, similarity)
    stars = found.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    found = saved(connected_components(stars.unionByName(more)), "components")

    whole = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(whole, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
