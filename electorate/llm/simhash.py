"""Detect and remove near-duplicate documents using SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from electorate.llm.batches import map_records
from electorate.llm.bits import BITS, unpack_bits
from electorate.llm.components import connected_components
from electorate.llm.pigeonhole import find_near_duplicate_edges, plan_probes
from electorate.llm.tables import salted_lookup_join
from electorate.llm.text import sanitize_text
from electorate.operators.skew import top_n_per_group
from electorate.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, fingerprint, component_id`` per document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Each text is read once and never
    truncated. Null, empty and blank texts have fingerprint 0 and are clustered like any other. Rows
    with a null id are dropped, and rows sharing an id count as one document with their minimum
    fingerprint. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(records: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, fingerprint(text, shingle_words)) for doc_id, text in records)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").cast("binary").alias("text")
    )
    fingerprints_df = map_records(
        texts_df.filter("doc_id IS NOT NULL"),
        compute_fingerprints,
        "doc_id LONG, fingerprint LONG",
    )
    doc_fingerprints_df = fingerprints_df.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )
    return group_fingerprints(materialize(doc_fingerprints_df), max_distance)


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id, fingerprint`` with unique ids.

    Fingerprints are deduplicated first, so each distinct value is searched only once.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(nodes_df, plan_probes(nodes_df, max_distance))
    )
    labels_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return salted_lookup_join(
        fingerprints_df, labels_df, "fingerprint", spread_by="doc_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    groups_df = near_duplicate_groups(docs_df, shingle_words, max_distance)
    representatives_df = groups_df.filter("doc_id = component_id").select("doc_id")
    keyed_df = docs_df.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    matched_df = keyed_df.join(representatives_df, "doc_id", "left_semi")
    return top_n_per_group(matched_df, ["doc_id"], [F.xxhash64("row.text")], 1).select(
        "row.*"
    )
