"""Exact top-k inner product search using vector-approximation files (VA-files).

Each vector is stored both exactly and quantized to a few bits per dimension, which identify its
grid cell. The cell bounds the vector's distance to a query, defined as the negated inner product.
A search scans the cells, then reads exact vectors in order of their lower bounds, stopping once no
remaining candidate can enter the top k.

Vectors and queries are both partitioned into fixed-size blocks. Each pair of blocks (a tile) is
searched independently and returns k rows per query, so memory and output stay bounded no matter
how many vectors are similar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import Batches, concat_ranges, slice_by_weight
from electorate.operators.skew import top_n_per_group, get_shuffle_partitions
from electorate.session import materialize

_BLOCK_VECTORS = 16_384
_BLOCK_QUERIES = 4_096
_VALUES_PER_BATCH = 1 << 21
# Bounds are widened by this fraction of a product's magnitude, far above any rounding error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class QuantizationGrid:
    """A uniform grid with ``2 ** bits`` cells of size ``width`` per dimension, starting at ``low``."""

    low: np.ndarray
    width: np.ndarray
    bits: int

    def approximate(self, vectors: np.ndarray) -> pa.Array:
        """Quantize each vector to bit-packed cell indices."""
        scaled = (vectors - self.low) / np.where(self.width > 0, self.width, 1)
        cells = scaled.clip(0, 2**self.bits - 1).astype(np.uint8)
        bits = np.unpackbits(
            cells[:, :, None], axis=2, count=self.bits, bitorder="little"
        )
        packed = np.packbits(bits.reshape(len(cells), -1), axis=1)
        return pa.array(map(bytes, packed), pa.binary())

    def centres(self, approximations: pa.Array) -> np.ndarray:
        """Return the centre of each quantized vector's cell."""
        num_rows = len(approximations)
        num_dims = len(self.low)
        packed = np.frombuffer(b"".join(approximations.to_pylist()), np.uint8).reshape(
            num_rows, -1
        )
        bits = np.unpackbits(packed, axis=1, count=num_dims * self.bits).reshape(
            num_rows, num_dims, self.bits
        )
        return (
            self.low
            + (np.packbits(bits, axis=2, bitorder="little")[:, :, 0] + 0.5) * self.width
        )

    def slack(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum distance error from replacing a vector with its cell centre."""
        extent = np.abs(self.low) + self.width * 2**self.bits
        return np.abs(queries) @ (self.width / 2 + _ROUNDING_MARGIN * extent)


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: a materialized ``id, vector, cells`` table with its grid and row count."""

    table: DataFrame
    grid: QuantizationGrid
    count: int


def build_index(embeddings_df: DataFrame, bits: int = 6) -> ApproximationFile:
    """Build an index over ``vec_id, embedding`` rows using 1 to 8 ``bits`` per dimension.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are
    duplicates. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored,
    and empty input produces an index that returns no results.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits")
    vectors_df = _filter_valid_embeddings(embeddings_df)
    components_df = vectors_df.select(
        F.posexplode("vector").alias("dimension", "value")
    )
    dimension_ranges = (
        components_df.groupBy("dimension").agg(F.min("value"), F.max("value")).collect()
    )
    low, high = np.zeros((2, max(len(dimension_ranges), 1)))
    for dimension, min_value, max_value in dimension_ranges:
        low[dimension], high[dimension] = min(min_value, 0), max(max_value, 0)
    grid = QuantizationGrid(low, (high - low) / 2**bits, bits)

    def quantize_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cells", grid.approximate(_to_matrix(batch["vector"], len(low)))
            )

    schema = "id LONG, vector ARRAY<DOUBLE>, cells BINARY"
    index_df = materialize(vectors_df.distinct().mapInArrow(quantize_batches, schema))
    return ApproximationFile(index_df, grid, index_df.count())


def top_k(
    index: ApproximationFile,
    queries_df: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_vectors: int = _BLOCK_VECTORS,
    block_queries: int = _BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` largest inner products per query.

    ``queries_df`` follows the same input rules as ``build_index``; different vectors with the same
    id share one ranking. Ranks start at 1, and ties go to the smaller id. Scores of integer vectors
    are exact below 2 ** 53.
    """
    if k < 1:
        raise ValueError("k must be positive")
    grid = index.grid
    valid_queries_df = materialize(_filter_valid_embeddings(queries_df).distinct())
    block_vectors = min(block_vectors, max(1, _VALUES_PER_BATCH // len(grid.low)))
    num_vector_blocks = max(1, -(-index.count // block_vectors))
    num_query_blocks = max(1, -(-valid_queries_df.count() // block_queries))

    def group_by_tile(df: DataFrame, query_block: Column, vector_block: Column):
        tiled_df = df.select(
            "*", query_block.alias("row"), vector_block.alias("column")
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        repartitioned_df = tiled_df.repartition(
            get_shuffle_partitions(df), "row", "column"
        )
        return repartitioned_df.groupBy("row", "column")

    def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        return search_block(grid, vectors, queries, k, skip_own_id)[0]

    candidates_df = (
        group_by_tile(
            index.table,
            _explode_all_blocks(num_query_blocks),
            _assign_block(num_vector_blocks),
        )
        .cogroup(
            group_by_tile(
                valid_queries_df,
                _assign_block(num_query_blocks),
                _explode_all_blocks(num_vector_blocks),
            )
        )
        .applyInArrow(search_tile, "query_id LONG, vec_id LONG, score DOUBLE")
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def search_block(
    grid: QuantizationGrid,
    vectors: pa.Table,
    queries: pa.Table,
    k: int,
    skip_own_id: bool,
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` within one block, and the number of exact vector reads."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    num_reads = 0
    if len(vectors) and len(queries):
        vectors = vectors.sort_by("id")
        vector_matrix = _to_matrix(vectors["vector"], len(grid.low))
        eligible_idx = _limit_duplicates(vector_matrix, k + 1)
        vector_matrix = vector_matrix[eligible_idx]
        vector_ids = vectors["id"].to_numpy()[eligible_idx]
        centres = grid.centres(vectors["cells"].take(eligible_idx))
        query_matrix = _to_matrix(queries["vector"], len(grid.low))
        query_ids = queries["id"].to_numpy()
        for batch_slice in slice_by_weight(
            np.full(len(query_matrix), len(vector_ids)), _VALUES_PER_BATCH
        ):
            approx_distances = -query_matrix[batch_slice] @ centres.T
            if skip_own_id:
                approx_distances[query_ids[batch_slice, None] == vector_ids] = np.inf
            candidates = _filter_candidates(
                approx_distances, grid.slack(query_matrix[batch_slice]), k
            )
            query_idx, vector_idx, distances = _refine_candidates(
                query_matrix[batch_slice], vector_matrix, *candidates, k
            )
            num_reads += len(query_idx)
            order = np.lexsort((vector_idx, distances, query_idx))
            top_idx = order[_rank_within_groups(query_idx[order]) < k]
            results.append(
                (
                    query_ids[batch_slice][query_idx[top_idx]],
                    vector_ids[vector_idx[top_idx]],
                    0.0 - distances[top_idx],
                )
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"]), num_reads


def _filter_candidates(
    approx_distances: np.ndarray, max_error: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Prune candidates whose lower bound exceeds the query's kth smallest upper bound.

    Returns query indices, vector indices and lower bounds, sorted by query and then lower bound.
    """
    kth_idx = min(k, approx_distances.shape[1]) - 1
    kth_upper_bound = (
        np.partition(approx_distances, kth_idx, axis=1)[:, kth_idx] + max_error
    )
    threshold = np.minimum(kth_upper_bound + max_error, np.finfo(np.float64).max)
    query_idx, vector_idx = np.nonzero(approx_distances <= threshold[:, None])
    lower_bounds = approx_distances[query_idx, vector_idx] - max_error[query_idx]
    order = np.lexsort((lower_bounds, query_idx))
    return query_idx[order], vector_idx[order], lower_bounds[order]


def _refine_candidates(
    query_matrix: np.ndarray,
    vector_matrix: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
    lower_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Compute exact distances until each query's top ``k`` is final, vectorized across queries.

    Returns the query indices, vector indices and exact distances of the evaluated candidates.
    """
    offsets = np.searchsorted(query_idx, np.arange(len(query_matrix) + 1))
    cursors, ends = offsets[:-1].copy(), offsets[1:]
    top_distances = np.full((len(query_matrix), k), np.inf)
    distances = np.full(len(query_idx), np.inf)
    active = np.flatnonzero(cursors < ends)
    batch_size = k
    while len(active):
        batch_size = min(
            batch_size,
            max(1, _VALUES_PER_BATCH // (len(active) * vector_matrix.shape[1])),
        )
        counts = np.minimum(ends[active] - cursors[active], batch_size)
        batch_idx = concat_ranges(cursors[active], counts)
        distances[batch_idx] = -np.einsum(
            "ij,ij->i",
            query_matrix[query_idx[batch_idx]],
            vector_matrix[vector_idx[batch_idx]],
        )
        batch_distances = np.full((len(active), batch_size), np.inf)
        batch_distances[np.arange(batch_size) < counts[:, None]] = distances[batch_idx]
        top_distances[active] = np.partition(
            np.hstack([top_distances[active], batch_distances]), k - 1, axis=1
        )[:, :k]
        cursors[active] += counts
        active = active[cursors[active] < ends[active]]
        active = active[lower_bounds[cursors[active]] <= top_distances[active, -1]]
        batch_size = batch_size + batch_size // 4 + 1
    is_evaluated = distances < np.inf
    return query_idx[is_evaluated], vector_idx[is_evaluated], distances[is_evaluated]


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector.

    Later duplicates can be dropped because they always lose the tie-break.
    """
    group_ids = (
        pa.array(map(bytes, vectors), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_rank_within_groups(group_ids[order]) < max_copies])


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Convert vectors to a matrix with ``num_dims`` columns, zero-padding or truncating each.

    Truncation is safe because extra components would only multiply the index's zero padding.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(num_dims, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :num_dims]


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    typed_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) vector"
    )
    return typed_df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("id", "vector"), F.lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
