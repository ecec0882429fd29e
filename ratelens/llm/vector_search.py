"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are packed into shards. For each shard and each block of queries, a task
sorts the shard's vectors along every dimension and walks those lists from the end
that adds most to the query's score. Each vector met is scored in full. The walk
stops as soon as the best score that an unseen vector could have, the threshold,
lies below the k-th score found, or no vector is left unseen. The best of each shard
are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.ranking import top_k_per_group
from ratelens.tables import read_table

SHARD_VECTORS = 4096
BLOCK_QUERIES = 512
# Places of every list that one step of the walk reads.
STEP = 128
_PACKED = "shard long, dims int, ids binary, vectors binary"


def _complete(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows that have a vector without a null component."""
    if batch.column(1).null_count:
        batch = batch.filter(batch.column(1).is_valid())
    components = batch.column(1).flatten()
    if components.null_count:
        complete = np.ones(batch.num_rows, bool)
        complete[pc.list_parent_indices(batch.column(1)).filter(components.is_null())] = False
        batch = batch.filter(pa.array(complete))
    return batch


def _pack(rows_per_pack: int):
    """Complete vectors of one length in rows of at most ``rows_per_pack``; batches bound the memory."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_complete, batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = batch.column(1)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            out = []
            for dims in np.unique(lengths):
                rows = np.flatnonzero(lengths == dims)
                for low in range(0, len(rows), rows_per_pack):
                    some = rows[low : low + rows_per_pack]
                    picked = values[starts[some][:, None] + np.arange(dims)].astype(np.int64)
                    out.append((int(ids[some[0]]), int(dims), ids[some].astype(np.int64).tobytes(), picked.tobytes()))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))]
                yield pa.record_batch(columns, names=["shard", "dims", "ids", "vectors"])

    return pack


def threshold_search(ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of one shard for one query; ties go to smaller ids.

    ``order[:, d]`` lists the shard's rows by ascending value in dimension ``d``.
    """
    n = len(ids)
    unseen = ids != query_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    used = np.flatnonzero(query)
    weights = query[used]
    for depth in range(0, n, STEP):
        # The end of each list that adds most: the last places for positive weights, the first for negative ones.
        places = np.where(weights > 0, order[::-1][depth : depth + STEP, used], order[depth : depth + STEP, used])
        reached = np.full(n, not len(used))  # without weights all score 0, and no list leads to the best
        reached[places] = True
        met = np.flatnonzero(reached & unseen)
        unseen[met] = False
        rows, scores = np.concatenate([rows, met]), np.concatenate([scores, vectors[met] @ query])
        if len(rows) > k:  # only these need sorting
            high = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[high], scores[high]
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        if not unseen.any():
            break
        # Added up as Python's whole numbers: components of different vectors may exceed 64 bits together.
        bound = sum(a * b for a, b in zip(vectors[places[-1], used].tolist(), weights.tolist()))
        if len(rows) == k and bound < scores[-1]:  # an equal score could still belong to a smaller id
            break
    return ids[rows], scores


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), dims)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), dims)
                order = np.argsort(vectors, axis=0, kind="stable")
                found = [(q, *threshold_search(ids, vectors, order, q, v, k)) for q, v in zip(query_ids, queries)]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(query_ids, [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[2] for f in found]).astype(np.int64)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return search


def _tasks(spark: SparkSession) -> int:
    """Packed rows are few and small but take long, so they are dealt out by number, not by size."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    ``vectors`` has a long ``vec_id`` and ``vector``, an array of whole numbers whose inner products fit 64 bits. Queries are the
    rows where ``is_query`` holds; a row is never its own result, nor is one of the same id. Vectors are compared with those
    of their own length. Rows with a null id, a null vector or a null component take no part; a row that is repeated can be
    found as often as it occurs. A query without candidates has no rows.
    """
    # Filters on the vector would compute it again, if it is itself computed, so packing leaves out the incomplete ones.
    known = vectors.where(F.col("vec_id").isNotNull())
    rows = known.select("vec_id", F.col("vector").cast("array<bigint>"))
    queries = known.where(is_query).select("vec_id", F.col("vector").cast("array<bigint>")).distinct()
    shards = rows.mapInArrow(_pack(SHARD_VECTORS), _PACKED)
    blocks = queries.mapInArrow(_pack(BLOCK_QUERIES), _PACKED).select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # Every shard meets every block of the stated queries: packed rows, so few of them, joined on the vectors' length.
    met = shards.join(blocks, "dims").repartition(_tasks(vectors.sparkSession), "shard", "query_ids")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_number_components(embedding: Column, scale: float = 1024.0) -> Column:
    """``floor(scale * x)`` of each component as a double; null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, against all others."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", whole_number_components(F.col("embedding")).alias("vector"))
    return top_k_search(vectors, F.col("vec_id") % 100 == 0)
