"""Exact top-k inner product search using tiled matrix multiplication and tree aggregation.

Neither side is broadcast or collected. Queries are hash-partitioned into blocks and candidates
into shards, so each (block, shard) pair is a bounded unit of work.
"""

from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, row_sums
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.tasks import configure_executors

# Number of scores computed per tile (8 MB).
_TILE_SCORES = 1 << 20
_LONG = np.iinfo(np.int64)
# Doubles represent integers exactly up to twice this value.
_MAX_EXACT_SUM = 2.0**52
# Scores are negated so that an ascending sort puts the best match first.
_TOP_K_SCHEMA = (
    "query_id long, shard long, best array<struct<negated: long, vec_id: long>>"
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value x to floor(scale * x).

    Embeddings that are null or contain a null, NaN or infinite component are dropped. Components
    outside the range of a long saturate.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    valid_embeddings = embeddings.where(F.forall("embedding", is_finite))
    return valid_embeddings.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Scores are
    exact and saturate at the range of a long. Ties are broken by ascending ``vec_id``. A query
    returns fewer than ``k`` rows if there are too few candidates. Missing and null components are
    treated as 0. Rows with a null id or vector are dropped, and the rest are deduplicated by id,
    keeping the greatest vector.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    configure_executors(queries.sparkSession)
    queries, candidates = _clean_vectors(queries), _clean_vectors(candidates)
    num_blocks, num_shards = (
        max(ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    top_k = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda block, shard: _search_block(block, shard, k, exclude_own_id),
            _TOP_K_SCHEMA,
        )
    )
    level_sizes = [ceil(num_shards / fan_in)]
    while level_sizes[-1] > 1:
        level_sizes.append(ceil(level_sizes[-1] / fan_in))
    for num_groups in level_sizes:
        top_k = top_k.groupBy(
            "query_id", (F.col("shard") % num_groups).alias("shard")
        ).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
    return top_k.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.negated")).alias("score"),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_id(typed.dropna(), "vec_id", "vector")


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each vector to a partition and replicate it for every partition of the other side."""
    return vectors.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), num_partitions)
    ).withColumn(
        replica_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))),
    )


def _search_block(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table({})
    group_pairs = product(
        _group_by_length_and_magnitude(block), _group_by_length_and_magnitude(shard)
    )
    return pa.concat_tables(
        _compute_top_k(*pair, k, exclude_own_id) for pair in group_pairs
    )


def _group_by_length_and_magnitude(vectors: pa.Table) -> list[pa.Table]:
    """Group vectors by length and magnitude so that outliers do not slow down the rest.

    One very long vector would widen the whole matrix, and one with a large norm would rule out
    using doubles.
    """
    components, lengths = _flatten_vectors(vectors["vector"])
    has_large_norm = (
        row_sums(components.astype(float) ** 2, lengths_to_offsets(lengths))
        >= _MAX_EXACT_SUM
    )
    group_keys = 2 * np.frexp(lengths)[1] + has_large_norm
    return [vectors.filter(group_keys == key) for key in np.unique(group_keys)]


def _compute_top_k(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _exact_matrices(block["vector"], shard["vector"])
    k, tile_rows = min(k, len(candidate_ids)), max(
        _TILE_SCORES // len(candidate_ids), 1
    )
    scores, indices = (np.empty((len(query_ids), k), np.int64) for _ in range(2))
    for start in range(0, len(query_ids), tile_rows):
        rows = slice(start, start + tile_rows)
        tile = (
            (queries[rows] @ candidates.T).clip(-_LONG.max, _LONG.max).astype(np.int64)
        )
        if exclude_own_id:
            tile[query_ids[rows, None] == candidate_ids] = _LONG.min
        indices[rows] = _top_k_indices(tile, k)
        scores[rows] = np.take_along_axis(tile, indices[rows], axis=1)
    is_valid = scores > _LONG.min
    hits = pa.StructArray.from_arrays(
        [-scores[is_valid], candidate_ids[indices[is_valid]]], ["negated", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(lengths_to_offsets(is_valid.sum(axis=1)), hits)
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_k})


def _flatten_vectors(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated components and the length of each vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return pc.list_flatten(vectors).fill_null(0).to_numpy(), lengths


def _exact_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build matrices of doubles if all dot products stay exact, or of Python integers otherwise.

    Every partial sum of a dot product is bounded by the product of the two vectors' norms.
    """
    matrices, sum_bound = [], 1.0
    for components, lengths in map(_flatten_vectors, vector_columns):
        matrix = np.zeros((len(lengths), lengths.max()), np.int64)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = components
        matrices.append(matrix)
        sum_bound *= np.linalg.norm(matrix, axis=1).max()
    width = min(matrix.shape[1] for matrix in matrices)
    dtype = float if sum_bound <= _MAX_EXACT_SUM else object
    return [matrix[:, :width].astype(dtype) for matrix in matrices]


def _top_k_indices(tile: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, by descending score and then ascending index."""
    threshold = np.partition(tile, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(tile >= threshold)
    order = np.lexsort((~tile[rows, columns], rows))
    row_starts = np.searchsorted(rows, np.arange(len(tile)))
    return columns[order][row_starts[:, None] + np.arange(k)]
