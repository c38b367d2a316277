"""Skew-aware operators for data in which one key may account for a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.session import materialize

# Target rows per task when a large table is sorted or aggregated in memory.
ROWS_PER_TASK = 1_000_000
# Broadcasting this many narrow rows takes about as much memory as one such task.
ROWS_PER_BROADCAST = 2_000_000
# Estimated size of a key and its values, counted against the broadcast threshold.
_BYTES_PER_KEY = 16
# Expected number of sampled rows for a key large enough to fill one task.
_SAMPLES_PER_TASK = 200
# A hot key is split into salt buckets of at most a quarter of a task's rows.
_SALTS_PER_TASK = 4
# Number of salted rankings merged in one task.
_RANKING_FAN_IN = 200


class SkewJoiner:
    """Joins for a large table with skewed ``keys``, and for DataFrames derived from it.

    Adaptive query execution (AQE) detects skew by compressed size, and rows that share a key
    compress so well that tens of millions can go undetected. When a join first needs a shuffle, one
    sample of all key columns finds the values that would fill a task, and each is salted in
    proportion to its frequency. Salting affects only partition balance, never the result.
    """

    def __init__(self, table: DataFrame, row_id: str, keys: Sequence[str]) -> None:
        self._table = table
        self._row_id = row_id
        self._keys = list(keys)
        self._busy: dict[str, DataFrame] = {}

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        also: str = "true",
        small_tasks: bool = False,
    ) -> DataFrame:
        """Inner or left join ``lookup`` on the integer ``key`` and the extra condition ``also``.

        With ``small_tasks``, a shuffle uses at least ``tasks`` partitions, for downstream steps
        that buffer rows in memory.
        """
        lookup = lookup.withColumnRenamed(key, "lookup_key")
        join_keys = {key: "lookup_key"}
        needs_shuffle = not self.may_broadcast(lookup)
        if needs_shuffle and (salt_counts := self.salts[key]):
            # Hashing keeps salts stable across task retries. Aggregated rows have no id but are
            # distinct.
            hash_cols = self._row_id if self._row_id in rows.columns else "*"
            salt_sql = f"pmod(hash({hash_cols}), {_salt_count_sql(key, salt_counts)})"
            explode_salts_sql = f"explode(sequence(0, {_salt_count_sql('lookup_key', salt_counts)} - 1))"
            rows = rows.withColumn("salt", F.expr(salt_sql))
            lookup = lookup.withColumn("lookup_salt", F.expr(explode_salts_sql))
            join_keys["salt"] = "lookup_salt"
        if needs_shuffle and small_tasks and self.tasks:
            # Spark would increase a lower partition count itself, and might shuffle a side twice.
            num_partitions = max(self.tasks, get_shuffle_partitions(rows))
            rows = rows.repartition(num_partitions, *join_keys)
            lookup = lookup.repartition(num_partitions, *join_keys.values())
        if needs_shuffle:
            lookup = without_broadcast(lookup)
        condition = " AND ".join(
            [*(f"{left} = {right}" for left, right in join_keys.items()), also]
        )
        return rows.join(lookup, F.expr(condition), how).drop(
            "lookup_key", "salt", "lookup_salt"
        )

    def join_busy_in_place(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, for when a small fraction of ``key`` values accounts for most rows.

        Keys found in a sample use a broadcast join, so only rows with other keys are shuffled.
        ``lookup`` must have one narrow row per key.
        """
        max_broadcast_keys = _broadcast_threshold(rows) // _BYTES_PER_KEY
        if self.may_broadcast(lookup) or max_broadcast_keys < 1 or not self.tasks:
            return self.join(rows, lookup, key, how)
        if key not in self._busy:
            sample = self._table.select(key).sample(
                min(max_broadcast_keys / self.size, 1.0), seed=0
            )
            self._busy[key] = materialize(sample.distinct())
        hot_keys = F.broadcast(self._busy[key])
        hot_lookup = F.broadcast(lookup.join(hot_keys, key, "left_semi"))
        hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
        remaining_rows = rows.join(hot_keys, key, "left_anti").select(rows.columns)
        return self.join(remaining_rows, lookup, key, how).unionByName(hot_joined)

    def may_broadcast(self, lookup: DataFrame) -> bool:
        """Return whether ``lookup`` is small enough to broadcast, in both bytes and rows.

        The planner uses compressed size, and sorted ids compress so well that tens of millions fit
        under its threshold. To keep small jobs fast, rows are counted only if the main table is
        large.
        """
        if not will_be_broadcast(lookup):
            return False
        return will_be_broadcast(self._table) or lookup.count() <= ROWS_PER_BROADCAST

    def repeated(self, rows: DataFrame, key: str, *other_keys: str) -> DataFrame:
        """Return duplicate ``key`` and ``other_keys`` combinations, with their count (``copies``).

        Nearly every row is unique, so a large table is pre-aggregated in small partitions. Hot keys
        are salted for that step, and all of their partial counts are kept for the final sum.
        """
        group_cols = [key, *other_keys]
        total_copies = F.sum("copies").alias("copies")
        rows = rows.withColumn("copies", F.lit(1))
        if self.tasks:
            num_salts_sql = (
                _salt_count_sql(key, self.salts[key]) if self.salts[key] else "1"
            )
            rows = (
                rows.withColumn(
                    "salt", F.expr(f"pmod(hash({self._row_id}), {num_salts_sql})")
                )
                .repartition(self.tasks, *group_cols, "salt")
                .groupBy(*group_cols, "salt")
                .agg(F.count("*").alias("copies"))
                .filter(f"copies > 1 OR {num_salts_sql} > 1")
            )
        return rows.groupBy(*group_cols).agg(total_copies).filter("copies > 1")

    def busy_owners(self, owners: DataFrame, key: str, owner_col: str) -> list[int]:
        """Return the ``owner_col`` values whose keys together would fill a quarter of a task.

        They are estimated from a sample, and there are at most about four per task.
        """
        fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
        sample = self._table.select(key).sample(fraction, seed=0)
        counts = owners.join(sample, key).groupBy(owner_col).count()
        hot_owners = counts.filter(
            F.col("count") > fraction * ROWS_PER_TASK / _SALTS_PER_TASK
        )
        return [value for value, _ in hot_owners.collect()]

    @cached_property
    def size(self) -> int:
        """The number of rows in the table."""
        return self._table.count()

    @cached_property
    def tasks(self) -> int | None:
        """The task count for the table at ``ROWS_PER_TASK``, or ``None`` if it fits in one task.

        AQE sizes partitions by compressed bytes, and narrow rows are so small that one task would
        get many millions.
        """
        if self.size <= ROWS_PER_TASK:
            return None
        parallelism = self._table.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(self.size / ROWS_PER_TASK), parallelism)

    @cached_property
    def salts(self) -> dict[str, dict[int, int]]:
        """The salt count per key column and hot value. A column has fewer hot values than tasks."""
        num_tasks = max(get_shuffle_partitions(self._table), self.tasks or 1)
        num_rows = max(self.size, 1)
        sample_size = min(num_rows, num_tasks * _SAMPLES_PER_TASK)
        sample = self._table.select(self._keys).sample(sample_size / num_rows, seed=0)
        counts = (
            sample.unpivot([], self._keys, "key", "value")
            .groupBy("key", "value")
            .count()
        )
        salt_counts: dict[str, dict[int, int]] = {key: {} for key in self._keys}
        for key, value, count in (
            counts.dropna().filter(F.col("count") > sample_size / num_tasks).collect()
        ):
            min_salts = _SALTS_PER_TASK * num_tasks * count / sample_size
            salt_counts[key][value] = 2 ** math.ceil(math.log2(min_salts))
        return salt_counts


def _salt_count_sql(column: str, salt_counts: dict[int, int]) -> str:
    """Build SQL for a value's salt count. Counts are powers of two, so a few hash sets suffice."""
    values_by_count = defaultdict(list)
    for value, count in salt_counts.items():
        values_by_count[count].append(str(value))
    cases = (
        f"WHEN {column} IN ({', '.join(values_by_count[n])}) THEN {n}"
        for n in sorted(values_by_count)
    )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, or let Spark choose if unset."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def prepare_skew_join_lookup(rows: DataFrame) -> DataFrame:
    """Rebalance one side of a join so that AQE can split skewed partitions on the other.

    AQE does so only if both sides are shuffled specifically for that join. A side that is already
    partitioned by the join key would prevent it.
    """
    return rows.hint("rebalance")


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``rows`` looks small enough on disk to be broadcast."""
    return rows.hint("merge") if will_be_broadcast(rows) else rows


def filter_by_keys(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Semi-join ``rows`` with ``lookup`` on ``key``, which may have duplicates on either side.

    When ``lookup`` is small, this filters a large table without shuffling it.
    """
    return rows.join(
        prepare_skew_join_lookup(lookup.select(*key).distinct()), list(key), "left_semi"
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    tasks: int | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``place``.

    Hot groups are pruned before being shuffled to a single task. Spark does this map-side for
    counts up to ``windowGroupLimitThreshold``. For larger counts, or when ``tasks`` sets the
    partition count, rows are first ranked within salt buckets.
    """

    def take_top_n(df: DataFrame, *salt_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        partitioned = df.repartition(tasks, *keys, *salt_cols) if tasks else df
        return partitioned.withColumn("place", row_number).filter(
            F.col("place") <= count
        )

    map_side_limit = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if tasks or count > int(map_side_limit):
        num_salts = tasks or get_shuffle_partitions(rows)
        while num_salts > 1:
            salted = rows.withColumn(
                "salt", F.pmod(F.hash(*rows.columns), F.lit(num_salts))
            )
            rows = take_top_n(salted, "salt").drop("place", "salt")
            num_salts //= _RANKING_FAN_IN
    return take_top_n(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Apply the planner's auto-broadcast size check, which PySpark doesn't expose."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
