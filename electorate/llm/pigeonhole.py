"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into ``m`` parts and assign each a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. A fingerprint within the distance is then within the threshold in at
least one part. Any such allocation finds all neighbours, so each fingerprint uses the one with the
lowest cost, estimated from table-wide histograms. Estimates affect performance, never correctness.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.llm.batches import (
    Batches,
    concat_ranges,
    broadcast_with_class,
    slice_by_weight,
)
from electorate.llm.bits import BITS, unpack_bits, mix64
from electorate.llm.components import to_star_edges

_ALL_BITS = (1 << BITS) - 1
_HISTOGRAM_CELLS = 1 << 16
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ProbePlan:
    """Plan for indexing and probing fingerprints. Its size is independent of the table size.

    Attributes:
        distance: Maximum Hamming distance between linked fingerprints.
        masks: Bitmask of each part.
        count: Number of fingerprints.
        crowding: Key skew: the fingerprint count in excess of chance, per part and hashed key.
        block_size: Number of fingerprints per block when a skewed bucket is split.
    """

    distance: int
    masks: list[int]
    count: int
    crowding: np.ndarray
    block_size: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's per-part thresholds, followed by its full-width threshold.

        In a very large group of near duplicates, every part has a hot key. Probing for each
        possible neighbour is then cheaper, and keeps the work linear in the group size.
        """
        costs = np.stack(
            [self._costs(part, fingerprints) for part in range(len(self.masks))], axis=1
        )
        thresholds, cost = allocate_thresholds(costs)
        use_enumeration = (cost > self._enumeration_cost) & self._has_huge_groups
        thresholds[use_enumeration] = -1
        return np.column_stack(
            [thresholds, np.where(use_enumeration, self.distance, -1)]
        )

    def entries_and_probes(self, batches: Batches) -> Batches:
        """Yield bucketed index entries (one per part) and probes for each ``fingerprint, node``."""
        names = ["fingerprint", "node", "bucket", "is_probe"]
        for batch in batches:
            fingerprints = _get_fingerprints(batch)
            for part, thresholds in enumerate(self.thresholds(fingerprints).T):
                if part < len(self.masks) or self._has_huge_groups:
                    for rows, buckets, is_probe in self._addresses(
                        part, fingerprints, thresholds
                    ):
                        bucket_columns = [
                            buckets.view("i8"),
                            np.full(len(rows), is_probe),
                        ]
                        yield pa.record_batch(
                            [*batch.take(rows).columns, *bucket_columns], names=names
                        )

    def _addresses(
        self, part: int, fingerprints: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Salt each entry into one block of its key; replicate probes to all blocks of theirs."""
        mask = [*self.masks, _ALL_BITS][part]
        keys = fingerprints & np.uint64(mask)
        block = mix64(fingerprints) % self._blocks(part, keys).astype("u8")
        yield np.arange(len(fingerprints)), _bucket_id(part, keys, block), False
        for radius in range(thresholds.max(initial=-1) + 1):
            flips = _flip_masks(mask, radius)
            probe_rows = np.flatnonzero(thresholds >= radius)
            for row_slice in slice_by_weight(
                np.full(len(probe_rows), len(flips)), _VALUES_PER_BATCH
            ):
                rows = np.repeat(probe_rows[row_slice], len(flips))
                probe_keys = (keys[probe_rows[row_slice], None] ^ flips).ravel()
                block_counts = self._blocks(part, probe_keys)
                for key_slice in slice_by_weight(block_counts, _VALUES_PER_BATCH):
                    counts = block_counts[key_slice]
                    block = concat_ranges(np.zeros_like(counts), counts).astype("u8")
                    buckets = _bucket_id(
                        part, np.repeat(probe_keys[key_slice], counts), block
                    )
                    yield np.repeat(rows[key_slice], counts), buckets, True

    def _costs(self, part: int, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost of each threshold from -1 to ``distance``."""
        mask = self.masks[part]
        costs = np.tile(
            _estimate_uniform_costs(mask.bit_count(), self.count, self.distance),
            (len(fingerprints), 1),
        )
        for radius in (0, 1):
            cells = _histogram_cell(
                (fingerprints & np.uint64(mask))[:, None] ^ _flip_masks(mask, radius)
            )
            costs[:, radius + 1 :] += self.crowding[part, cells].sum(
                axis=1, keepdims=True
            )
        return costs

    def _blocks(self, part: int, keys: np.ndarray) -> np.ndarray:
        if part == len(self.masks):
            return np.ones(len(keys), np.int64)
        return 1 + self.crowding[part, _histogram_cell(keys)] // self.block_size

    @property
    def _enumeration_cost(self) -> float:
        return _estimate_uniform_costs(BITS, self.count, self.distance)[-1]

    @property
    def _has_huge_groups(self) -> bool:
        return self.crowding.max(axis=1).sum() > self._enumeration_cost


def plan_probes(
    fingerprints: DataFrame, distance: int, block_size: int = 2048
) -> ProbePlan:
    """Group bits into parts and build key histograms from all distinct ``fingerprint`` values."""
    count = fingerprints.count()
    co_occurrences = _sum_over_batches(
        fingerprints, (BITS, BITS), lambda values: _co_occurrences(unpack_bits(values))
    )
    masks = group_correlated_bits(
        co_occurrences, count, _cheapest_part_count(count, distance)
    )

    def build_histograms(values: np.ndarray) -> np.ndarray:
        cells = (_histogram_cell(values & np.uint64(mask)) for mask in masks)
        return np.stack(
            [np.bincount(cell, minlength=_HISTOGRAM_CELLS) for cell in cells]
        )

    counts = _sum_over_batches(
        fingerprints, (len(masks), _HISTOGRAM_CELLS), build_histograms
    )
    baseline = np.quantile(counts, 0.99, axis=1, keepdims=True).astype(np.int64)
    return ProbePlan(
        distance, masks, count, np.maximum(counts - baseline, 0), block_size
    )


def find_near_duplicate_edges(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    """Return ``node`` edges with the same connected components as the near-duplicate pairs.

    Pairs are verified and reduced to star edges within each task, so dense groups yield few edges.
    """
    broadcast_plan = broadcast_with_class(fingerprints.sparkSession, plan)
    bucketed = fingerprints.select("fingerprint", "node").mapInArrow(
        lambda batches: broadcast_plan.value.entries_and_probes(batches),
        "fingerprint LONG, node LONG, bucket LONG, is_probe BOOLEAN",
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "is_probe"
    )
    return partitioned.mapInArrow(
        partial(_verify_candidates, distance=plan.distance), "node LONG, near LONG"
    )


def group_correlated_bits(
    co_occurrences: np.ndarray, count: int, n_parts: int
) -> list[int]:
    """Build masks of near-equal width by greedily adding the most correlated remaining bit.

    ``co_occurrences`` counts how often two bits are both set. Concentrating correlated bits in the
    first parts keeps the other parts selective, so threshold allocation favours those.
    """
    joint = co_occurrences / max(count, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    affinity = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(affinity, 0)
    unassigned, masks = list(range(BITS)), []
    for width in _part_widths(n_parts):
        selected = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        masks.append(sum(1 << bit for bit in selected))
    return masks


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's cheapest full-recall thresholds and their cost by dynamic programming.

    ``costs[row, part, threshold + 1]`` covers thresholds from -1 to the maximum distance.
    """
    n_rows, n_parts, n_levels = costs.shape
    min_costs = np.full((n_rows, n_levels), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros((n_parts, n_rows, n_levels), np.int64)
    for part in range(n_parts):
        for budget in reversed(range(n_levels)):
            options = min_costs[:, budget::-1] + costs[:, part, : budget + 1]
            choices[part, :, budget], min_costs[:, budget] = options.argmin(
                axis=1
            ), options.min(axis=1)
    thresholds = np.zeros((n_rows, n_parts), np.int64)
    remaining = np.full(n_rows, n_levels - 1)
    for part in reversed(range(n_parts)):
        allocated = choices[part, np.arange(n_rows), remaining]
        thresholds[:, part], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[:, -1]


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Compare probes with their bucket's entries, which sort first. Only entries are buffered."""
    entries = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.column_stack(
            [batch[name] for name in ("bucket", "fingerprint", "node")]
        )
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        entries = np.concatenate(
            [entries[entries[:, 0] == rows[0, 0]], rows[~is_probe]]
        )
        buckets, fingerprints, nodes = entries.T
        probe_buckets, probe_fingerprints, probe_nodes = rows[is_probe].T
        starts = np.searchsorted(buckets, probe_buckets, "left")
        counts = np.searchsorted(buckets, probe_buckets, "right") - starts
        for probe_slice in slice_by_weight(counts, _VALUES_PER_BATCH):
            probe_idx = np.repeat(
                np.arange(probe_slice.start, probe_slice.stop), counts[probe_slice]
            )
            entry_idx = concat_ranges(starts[probe_slice], counts[probe_slice])
            is_match = (
                np.bitwise_count(
                    (probe_fingerprints[probe_idx] ^ fingerprints[entry_idx]).view("u8")
                )
                <= distance
            )
            # Each pair is found from both sides, so emit it only from the larger node.
            is_match[is_match] = (
                nodes[entry_idx[is_match]] < probe_nodes[probe_idx[is_match]]
            )
            edges = to_star_edges(
                pa.array(probe_nodes[probe_idx[is_match]]),
                pa.array(nodes[entry_idx[is_match]]),
            )
            yield pa.record_batch(list(edges), names=["node", "near"])


def _sum_over_batches(
    fingerprints: DataFrame,
    shape: tuple[int, int],
    count_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the results."""

    def sum_partition(batches: Batches) -> Batches:
        sums = sum(
            (count_fn(_get_fingerprints(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "cell LONG, total LONG"
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return totals


def _co_occurrences(bits: np.ndarray) -> np.ndarray:
    matrix = bits.astype(np.float64)
    return (matrix.T @ matrix).astype(np.int64)


def _cheapest_part_count(count: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    More parts need fewer probes, but their shorter keys collide more often as the table grows.
    """

    def estimate_cost(n_parts: int) -> float:
        costs = np.stack(
            [
                _estimate_uniform_costs(width, count, distance)
                for width in _part_widths(n_parts)
            ]
        )
        return allocate_thresholds(costs[None])[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def _estimate_uniform_costs(width: int, count: int, distance: int) -> np.ndarray:
    """Estimate the cost of each threshold from -1 to ``distance``, assuming uniform keys."""
    probes = np.cumsum([0.0, *(comb(width, radius) for radius in range(distance + 1))])
    return probes * (_PROBE_COST + count / 2**width)


def _part_widths(n_parts: int) -> list[int]:
    return [(BITS + part) // n_parts for part in range(n_parts)]


def _flip_masks(mask: int, radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return np.array(
        [sum(selected) for selected in combinations(bits, radius)], np.uint64
    )


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _histogram_cell(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys) % _HISTOGRAM_CELLS).astype(np.int64)


def _bucket_id(part: int, keys: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Hash part, key and block into a bucket id. Collisions only add candidates to verify."""
    return mix64(mix64(keys) + part) + block
