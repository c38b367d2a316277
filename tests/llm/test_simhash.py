import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from electorate.llm import pigeonhole, simhash
from electorate.llm.bits import unpack_bits
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_prose,
    reference_connected_components,
    table,
)
from tests.support.results import collect_sorted, values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints():
    """Generate chains of fingerprints a few bits apart, plus a dense cluster varying in only 12 bits."""
    rng, fingerprints = Random(3), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints |= {value ^ (rng.getrandbits(12) << 20) for _ in range(300)}
    return np.array(sorted(fingerprints), np.uint64)


def expected_groups(fingerprints, distance):
    edges = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )
    return reference_connected_components(range(len(fingerprints)), edges.tolist())


@settings(max_examples=300)
@given(st.text("abAZÉß \t\n\x0b\x1c\xa0😀"))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b c " * 12_000 + "z " * 70_000
    assert simhash.fingerprint(text.encode()) == simhash.fingerprint(b"z z z")


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((50, 3, 5)).cumsum(axis=2)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row, row_costs in enumerate(costs):
        assert thresholds[row].sum() == 3 - 3 + 1
        assert total_costs[row] == pytest.approx(
            row_costs[range(3), thresholds[row] + 1].sum()
        )
        assert total_costs[row] == pytest.approx(
            min(
                row_costs[range(3), allocation].sum()
                for allocation in valid_allocations
            )
        )


def test_correlated_bits_are_grouped_in_same_mask():
    bits = unpack_bits(
        np.random.default_rng(0).integers(0, 2**64, 2_000, np.uint64)
    ).astype(int)
    bits[:, ::4] = bits[:, :1]
    masks = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sum(masks) == 2**64 - 1
    assert masks[0] & 0x1111111111111111 == 0x1111111111111111


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_groups_match_all_pairs_comparison(spark, distance):
    fingerprints = make_clustered_fingerprints()
    rows = list(enumerate(fingerprints.view("i8").tolist()))
    fingerprints_df = table(spark, rows, "doc_id LONG, f LONG").selectExpr(
        "doc_id", "f AS fingerprint"
    )
    actual = simhash.group_fingerprints(fingerprints_df, distance).select(
        "doc_id", "component_id"
    )
    assert dict(collect_sorted(actual)) == expected_groups(fingerprints, distance)


@pytest.mark.parametrize(
    ("exaggeration", "block_size", "enumerates"),
    [(1, 16, False), (5_000, 1_000_000, False), (50_000, 1_000_000, True)],
)
def test_splitting_or_enumerating_skewed_buckets_preserves_components(
    spark, exaggeration, block_size, enumerates
):
    """Enumeration costs the equivalent of 104,050 candidates; the best bit group here yields about 10."""
    fingerprints = make_clustered_fingerprints()
    rows = list(enumerate(fingerprints.view("i8").tolist()))
    fingerprints_df = table(spark, rows, "node LONG, f LONG").selectExpr(
        "node", "f AS fingerprint"
    )
    plan = pigeonhole.plan_probes(fingerprints_df, 2, block_size)
    plan = replace(plan, crowding=plan.crowding * exaggeration)

    edges = collect_sorted(pigeonhole.find_near_duplicate_edges(fingerprints_df, plan))

    assert (plan.thresholds(fingerprints)[:, -1] == 2).any() == enumerates
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == expected_groups(fingerprints, 2)
    assert len(edges) < 2 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group_with_edge_case_input(spark):
    long_text = random_prose(1, 20_000)
    other_text = random_prose(2, 300)
    rows = [
        (5, long_text),
        (3, long_text.replace("ka", "KA")),
        (9, f"{long_text} more"),
        *[(7, other_text)] * 2,
    ]
    rows += [
        (11, None),
        (12, ""),
        (13, " \n"),
        (None, random_prose(3, 300)),
        (14, "two words"),
    ]
    docs = table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)

    deduplicated = simhash.drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [3, 7, 11, 14]


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()
