"""Data-driven chart bins, computed with k-means on log-transformed edit counts."""

import json
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.session import materialize

# Distances within this tolerance are treated as a tie, resolved in favour of the lowest bin.
_TIE_TOLERANCE = 1e-12


def natural_bins(
    frequencies: DataFrame, num_bins: int = 6, max_passes: int = 100
) -> DataFrame:
    """Cluster the positive values of each series in a ``series, value, cnt`` frequency table.

    Centroids are initialised evenly between the minimum and maximum log values, so the result is
    deterministic. Returns the non-empty bins with their minimum, maximum, ``cnt`` and geometric
    mean (``centre``).
    """
    points = materialize(
        frequencies.filter("value > 0").withColumn("log", F.log("value"))
    ).cache()
    try:
        clusters = _run_kmeans(points, num_bins, max_passes)
    finally:
        points.unpersist()
    return clusters.select(
        "series", "bin", "low", "high", "cnt", F.exp("mean_log").alias("centre")
    )


def _run_kmeans(points: DataFrame, num_bins: int, max_passes: int) -> DataFrame:
    """Run k-means until convergence or ``max_passes`` and return the final clusters.

    Each iteration runs one aggregation across all series and collects one row per bin.
    """
    bounds = points.groupBy("series").agg(F.min("log"), F.max("log")).collect()
    centroids = {
        series: [low + (i + 0.5) * (high - low) / num_bins for i in range(num_bins)]
        for series, low, high in bounds
    }
    previous_assignment = None
    for _ in range(max_passes):
        clusters = _assign_clusters(points, centroids)
        cluster_rows = clusters.collect()
        # Bins are intervals, so unchanged bounds imply unchanged assignments.
        assignment = {(row.series, row.bin, row.low, row.high) for row in cluster_rows}
        if assignment == previous_assignment:
            break
        previous_assignment = assignment
        for row in cluster_rows:
            centroids[row.series][row.bin - 1] = row.mean_log
    return clusters


def _assign_clusters(points: DataFrame, centroids: dict[str, list[float]]) -> DataFrame:
    """Assign each value to its nearest centroid and aggregate per cluster.

    Centroids stay in ascending order across iterations.
    """
    edges = {
        series: [
            (lower + upper + _TIE_TOLERANCE) / 2
            for lower, upper in pairwise(sorted_centroids)
        ]
        for series, sorted_centroids in centroids.items()
    }
    edges_by_series = F.from_json(
        F.lit(json.dumps(edges)), "MAP<STRING, ARRAY<DOUBLE>>"
    )
    return (
        points.withColumn("edges", edges_by_series)
        .groupBy(
            "series",
            F.expr("1L + size(filter(edges[series], edge -> log > edge)) AS bin"),
        )
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(cnt) AS cnt"),
            F.expr("sum(cnt * log) / sum(cnt) AS mean_log"),
        )
    )
