"""Nearest-row search over a vector table: packed shards, queries in blocks, exact merging.

Rows are packed, as they lie in the table's partitions, into shards of bounded
size; each shard carries a search structure. Queries are sent to all shards in
blocks of bounded size, so neither side ever meets whole in one place. Each task
keeps a query's best ``k`` rows over its shards and one small shuffle merges them.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscore.llm.storage import written
from clickscore.session import fresh_path

#: Bytes of vectors in one shard and in one block of queries.
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 8 << 20
SHARDS_PER_FILE = 8


def finite(vector: Column) -> Column:
    """True for vectors with at least one component and no null, NaN or infinite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of each vector length in a batch of ``id`` and ``vector`` columns."""
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    vectors = batch.column("vector")
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    for dim in np.unique(sizes):
        rows = np.flatnonzero(sizes == dim)
        yield ids[rows], values[offsets[rows][:, None] + np.arange(dim)]


class Groups:
    """Distinct vectors of a shard, each with the ascending ids of the rows that hold it."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        matrix = np.ascontiguousarray(matrix) + 0  # one zero: -0.0 becomes 0.0
        keys = matrix.view(np.dtype((np.void, matrix.dtype.itemsize * matrix.shape[1]))).ravel()
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        order = np.lexsort((ids, inverse))
        self.matrix, self.ids = matrix[first], ids[order]
        self.starts = np.searchsorted(inverse[order], np.arange(len(first) + 1))

    def rows(self, query: np.ndarray, group: np.ndarray, score: np.ndarray, query_ids: np.ndarray, k: int):
        """(query, id, score) of the rows behind matched groups, without a query's own id.

        The k + 1 smallest ids of a group are enough: its rows tie in every score.
        """
        count = np.minimum(np.diff(self.starts)[group], k + 1)
        pair = np.repeat(np.arange(len(group)), count)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        ids = self.ids[self.starts[group][pair] + step]
        other = ids != query_ids[query[pair]]
        return query[pair][other], ids[other], score[pair][other]


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int):
    """Each query's ``k`` highest scores, ties to the smaller id; a repeated id counts once."""
    order = np.lexsort((-score, ids, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, score = query[new], ids[new], score[new]
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[keep], score[keep]


def build_index(rows: DataFrame, build: Callable[[np.ndarray, np.ndarray], object], name: str) -> DataFrame:
    """Pack every row of (id, vector) into shards and store ``build(ids, matrix)`` of each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = defaultdict(list)

        def shard(dim: int) -> pa.RecordBatch:
            ids, matrix = (np.concatenate(x) for x in zip(*held.pop(dim), strict=True))
            return pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "shard": [pickle.dumps(build(ids, matrix), 5)]})

        for batch in batches:
            for ids, matrix in matrices(batch):
                dim = matrix.shape[1]
                step = max(1, SHARD_BYTES // (8 * dim))
                for at in range(0, len(ids), step):
                    held[dim].append((ids[at : at + step], matrix[at : at + step]))
                    if sum(len(x) for x, _ in held[dim]) >= step:
                        yield shard(dim)
        for dim in list(held):
            yield shard(dim)

    return written(rows.mapInArrow(pack, "dim int, shard binary"), name, SHARDS_PER_FILE)


def search_index(index: DataFrame, queries: DataFrame, search: Callable, k: int, score_type: str) -> DataFrame:
    """The ``k`` best rows of ``index`` for each row (id, vector) of ``queries``.

    ``search(shard, query_ids, query_matrix, k)`` returns arrays (query, id, score).
    Queries with a repeated id count once. Returns query_id, rank, vec_id, score.
    """
    spark = index.sparkSession
    queries = written(queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    size = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dim")).first()
    blocks = max(1, ceil(size["n"] * (size["dim"] or 1) * 8 / BLOCK_BYTES))
    schema = f"query_id long, vec_id long, score {score_type}"
    out = fresh_path(spark, "llm", "matches")

    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        asked = {m.shape[1]: (i, m) for b in part.to_batches() if b.num_rows for i, m in matrices(b)}

        def match(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            found = {}
            for batch in batches:
                for dim, shard in zip(batch.column("dim").to_pylist(), batch.column("shard"), strict=True):
                    if dim in asked:
                        new = search(pickle.loads(shard.as_py()), *asked[dim], k)
                        found[dim] = best(*(np.concatenate(x) for x in zip(found[dim], new, strict=True)), k) if dim in found else new
            for dim, (query, ids, score) in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(asked[dim][0][query]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])

        found = index.mapInArrow(match, schema).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
    return spark.read.schema(f"query_id long, rank int, vec_id long, score {score_type}").parquet(out)
