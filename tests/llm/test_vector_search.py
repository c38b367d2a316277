import numpy as np
import pyarrow as pa
import pytest

from electorate.llm.vector_search import (
    QuantizationGrid,
    build_index,
    search_block,
    top_k,
)
from tests.llm.support import table
from tests.support.results import assert_same_rows, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(vectors, query_ids, k):
    return [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted(
                (-vectors[query_id] @ v, i)
                for i, v in enumerate(vectors)
                if i != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("bits", "whole_numbers"), [(1, True), (6, True), (8, False)])
def test_top_k_matches_brute_force_across_blocks_with_duplicates(
    spark, bits, whole_numbers
):
    vectors = np.random.default_rng(bits).normal(0, 2, (600, 7))
    vectors = np.round(vectors) if whole_numbers else vectors
    vectors[::3] = vectors[0]
    embeddings = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, bits)
    queries = embeddings.filter("vec_id % 10 = 0")

    result = top_k(index, queries, 5, block_vectors=200, block_queries=25)

    assert_same_rows(
        collect_sorted(result), brute_force_top_k(vectors, range(0, 600, 10), 5)
    )


def test_search_block_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(0).normal(size=(5_000, 32))
    grid = QuantizationGrid(vectors.min(axis=0), np.ptp(vectors, axis=0) / 64, 6)
    cells = grid.approximate(vectors)
    block = pa.table({"id": range(5_000), "vector": vectors.tolist(), "cells": cells})

    result, exact_reads = search_block(grid, block, block[:20], 10, skip_own_id=True)

    assert result["vec_id"].to_pylist() == [
        row[2] for row in brute_force_top_k(vectors, range(20), 10)
    ]
    assert exact_reads < 20 * 5_000 * 0.02
    assert len(cells[0].as_py()) == 32 * 6 // 8


def test_top_k_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [-np.inf, 1.0]),
    ]
    embeddings = table(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)

    result = top_k(
        build_index(embeddings), embeddings.filter("vec_id NOT IN (2, 3, 4)"), 20
    )

    assert collect_sorted(result) == [(1, 1, 2, 3.0), (1, 2, 4, 3.0), (1, 3, 3, 0.0)]


@pytest.mark.parametrize("content", [[], [(1, [1.0])]])
def test_top_k_is_empty_without_other_vectors(spark, content):
    embeddings = table(spark, content, EMBEDDINGS_SCHEMA)
    assert top_k(build_index(embeddings), embeddings, 3).isEmpty()
