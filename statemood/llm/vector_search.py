"""Exact top-k search by inner product, as a Voronoi join.

Vectors are grouped by their nearest pivot.  A query's scores with a bounded
sample of all vectors bound its k-th best score from below, and the radius of a
cell bounds the scores that the query can reach there from above.  So a query goes only to
the cells that can still hold one of its best.

Large cells are cut into blocks.  A task keeps one block of vectors in memory and
passes its queries by it, so vectors are shuffled once and only queries are copied:
one copy for each block in reach, whatever the number of vectors in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

# How many vectors give the lower bounds.
SAMPLE_ROWS = 4096
# A table is cut into about this many blocks, unless they would be larger than a task should hold.
BLOCKS, MOST_BLOCK_ROWS = 128, 2**18


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that hold a null or non-finite one."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    return F.when(F.forall(vector, finite), whole)


def matrix(vectors: pd.Series | list, size: int) -> np.ndarray:
    """Rows of integers; a vector with fewer than ``size`` components ends in zeros."""
    if all(len(v) == size for v in vectors):
        return np.array([*vectors], np.int64).reshape(-1, size)
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows, as whole numbers; floating point is used where it is exact."""
    largest = left.shape[1]
    for side in (left, right):
        largest *= max(float(side.max(initial=0)), -float(side.min(initial=0)))
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return left.astype(kind) @ right.T.astype(kind)


def rows_in_block(total: int, least: int = 2048) -> int:
    """How many vectors a block holds: more in larger tables, so that queries are copied to few blocks."""
    return max(least, min(-(-total // BLOCKS), MOST_BLOCK_ROWS))


def unpacked(vectors: pd.Series, kind: np.dtype, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(-1, size)


def assign_cells(pivots: np.ndarray, kind: np.dtype):
    """A function for ``mapInPandas``: packs each vector, and adds its nearest pivot and the distance to it."""
    centres = pivots.astype(np.float64)
    norms = (centres ** 2).sum(axis=1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            whole = matrix(rows["vector"], pivots.shape[1])
            vectors = whole.astype(np.float64)
            cell = np.argmin(norms - 2 * vectors @ centres.T, axis=1) if len(rows) else np.zeros(0, int)
            yield pd.DataFrame({"id": rows["id"], "vector": [row.tobytes() for row in whole.astype(kind)],
                                "cell": cell.astype(np.int32), "distance": np.linalg.norm(vectors - centres[cell], axis=1)})
    return assign


def blocks_in_reach(pivots: np.ndarray, radius: np.ndarray, blocks: list[np.ndarray], sample: np.ndarray, kind: np.dtype, k: int):
    """A function for ``mapInPandas``: adds to each query the blocks that it needs, and a score below all that it looks for.

    ``blocks`` holds the numbers of each cell's blocks.  The query itself may be in
    the sample, so the bound is the sample's best score but ``k``.
    """
    centres = pivots.astype(np.float64)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                rows = batch.iloc[at:at + 1024]
                queries = unpacked(rows["vector"], kind, pivots.shape[1])
                if len(sample) > k:
                    below = np.partition(products(queries, sample), -(k + 1), axis=1)[:, -(k + 1)].astype(np.int64) - 1
                else:
                    below = np.full(len(queries), np.iinfo(np.int64).min)
                queries = queries.astype(np.float64)
                spread = np.linalg.norm(queries, axis=1)[:, None] * radius
                centre_scores = queries @ centres.T
                slack = 1e-9 * (np.abs(centre_scores) + spread) + 1e-6
                needed = centre_scores + spread + slack >= below[:, None]
                yield pd.DataFrame({"id": rows["id"], "vector": rows["vector"], "below": below,
                                    "blocks": [np.concatenate([blocks[cell] for cell in np.flatnonzero(row)]) for row in needed]})
    return reach


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, below: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> np.ndarray:
    """Rows of (position of the query, id, score) with the ``k`` best of each query that exceed ``below``.  ``ids`` ascend."""
    best, below = np.zeros((0, 3), np.int64), below.copy()
    # The first step is short: of many equal vectors, it already finds enough to pass over the rest.
    steps = [0, *range(256, len(ids), 8192), len(ids)]
    for start, end in zip(steps, steps[1:], strict=False):
        scores = products(queries, vectors[start:end])
        query, at = np.divmod(np.flatnonzero(scores > below.astype(scores.dtype)[:, None]), max(end - start, 1))
        other = ids[start + at] != query_ids[query]
        query, at = query[other], at[other]
        if len(query):
            best = np.concatenate([best, np.stack([query, ids[start + at], scores[query, at].astype(np.int64)], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            last = best[rank == k - 1]
            below[last[:, 0]] = last[:, 2]  # later ids lose ties
            best = best[rank < k]
    return best


def best_in_blocks(size: int, kind: np.dtype, k: int):
    """A function for ``mapInPandas``: the best of a block for each query sent there.

    Rows come by block, first its vectors in the order of their ids, then its queries.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, ids, vectors = None, [], []
        for batch in batches:
            for (number, asked), rows in batch.groupby(["block", "asked"]):
                if number != block:
                    block, ids, vectors = number, [], []
                if not asked:
                    ids.append(rows["id"].to_numpy())
                    vectors.append(unpacked(rows["vector"], kind, size))
                    continue
                ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for at in range(0, len(rows), 512):
                    some = rows.iloc[at:at + 512]
                    query_ids = some["id"].to_numpy()
                    best = best_of_block(unpacked(some["vector"], kind, size), query_ids, some["below"].to_numpy(), vectors[0], ids[0], k)
                    yield pd.DataFrame({"query_id": query_ids[best[:, 0]], "vec_id": best[:, 1], "score": best[:, 2]})
    return solve


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 64, block_rows: int = 2048) -> DataFrame:
    """The ``k`` best matches of every query among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``id`` and ``vector`` (integers); ``is_query`` picks the
    queries by ``id``.  The score is the exact inner product, and ties go to the
    smaller id.  Rows with a null id or vector take no part; a shorter vector
    counts as if it ended in zeros.  A query with fewer than ``k`` others gets them all.
    Cells of up to ``block_rows`` rows are never cut.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.where("id is not null and vector is not null").select("id", "vector"), "vectors")
    size, low, high, total = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")),
                                      F.count(F.lit(1))).first()
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    kind = np.result_type(np.min_scalar_type(min(low, -1)), np.min_scalar_type(-max(high, 1) - 1))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(max(pivots, SAMPLE_ROWS)).collect()
    sample = matrix([row["vector"] for row in drawn], size)
    centres = np.unique(sample[:pivots], axis=0)
    placed = saved(rows.mapInPandas(assign_cells(centres, kind), "id bigint, vector binary, cell int, distance double"), "vector_cells")

    block_rows = rows_in_block(total, block_rows)
    radius, blocks, n_blocks = np.zeros(len(centres)), [np.zeros(0, int)] * len(centres), 0
    for row in placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        parts = -(-row["n"] // block_rows)
        radius[row["cell"]], blocks[row["cell"]] = row["radius"], np.arange(n_blocks, n_blocks + parts)
        n_blocks += parts
    numbers = spark.createDataFrame([(cell, own.tolist()) for cell, own in enumerate(blocks)], "cell int, blocks array<int>")
    own_block = F.get("blocks", F.pmod(F.xxhash64("id"), F.size("blocks")).cast("int"))
    held = (placed.join(F.broadcast(numbers), "cell")  # a row per pivot
            .select(own_block.alias("block"), F.lit(False).alias("asked"), "id", "vector", F.lit(0).cast("bigint").alias("below")))
    asked = (placed.where(is_query).select("id", "vector")
             .mapInPandas(blocks_in_reach(centres, radius, blocks, sample, kind, k), "id bigint, vector binary, below bigint, blocks array<int>")
             .select(F.explode("blocks").alias("block"), F.lit(True).alias("asked"), "id", "vector", "below"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (held.unionByName(asked).repartition(min(n_blocks, -(-total // 2048)), "block").sortWithinPartitions("block", "asked", "id")
            .mapInPandas(best_in_blocks(size, kind, k), "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
