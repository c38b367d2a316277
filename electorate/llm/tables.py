"""Join and row-numbering helpers for tables with skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.operators.ordering import before
from electorate.operators.skew import get_shuffle_partitions, will_be_broadcast


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Column | str
) -> DataFrame:
    """Perform a null-safe left join to ``lookup_df``, which must have one row per ``join_key``.

    Unless ``lookup_df`` is under Spark's broadcast threshold, rows are salted with a hash of
    ``spread_by`` to distribute each key across the shuffle partitions. A lookup row is replicated
    only for salts that occur with its key, so rare keys add no cost and no hot key list is needed.
    """
    lookup_df = lookup_df.withColumnRenamed(join_key, "lookup_key")
    keys_match = F.col(join_key).eqNullSafe(F.col("lookup_key"))
    if will_be_broadcast(lookup_df):
        return df.join(lookup_df, keys_match, "left").drop("lookup_key")
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df)))
    )
    key_salts_df = salted_df.select(
        join_key, F.col("salt").alias("lookup_salt")
    ).distinct()
    replicated_df = key_salts_df.join(lookup_df, keys_match).drop(join_key)
    joined_df = salted_df.join(
        replicated_df, keys_match & (F.col("salt") == F.col("lookup_salt")), "left"
    )
    return joined_df.drop("lookup_key", "salt", "lookup_salt")


def assign_global_index(df: DataFrame, index_col: str) -> DataFrame:
    """Replace ``task`` and ``ordinal`` (zero-based within each task) with a contiguous index.

    The input rows are not shuffled: only one offset per task is computed and broadcast.
    """
    preceding_count = F.sum("count").over(before(Window.orderBy("task")))
    offsets_df = (
        df.groupBy("task")
        .count()
        .select("task", F.zeroifnull(preceding_count).alias("earlier"))
    )
    other_cols = [column for column in df.columns if column not in ("task", "ordinal")]
    global_index = (F.col("earlier") + F.col("ordinal")).alias(index_col)
    return df.join(F.broadcast(offsets_df), "task").select(global_index, *other_cols)
