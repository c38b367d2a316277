"""Cheap pre-filters that prune a large table before it is joined with a set of keys.

Both filters are bounded in size and have no false negatives. With too many keys the false positive
rate rises, which costs time but never changes the join result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.numbers import long_array
from electorate.session import materialize

_RANGE_CELLS = 16_384
# Each range adds 150 bytes to one generated method, which the JVM compiles only up to 8,000 bytes.
_MAX_RANGES = 16
_MAX_BITMAP_WORDS = 1 << 22


def near_keys(wanted: DataFrame, key: str) -> Column:
    """Build a range predicate on the integer or date ``key`` that covers the keys in ``wanted``.

    The ranges are pushed down to the Parquet scan, which skips the gaps in a sorted table. Within
    the ranges, a bitmap of much finer buckets filters out more rows at a constant cost per row.
    """
    is_date = (key, "date") in wanted.dtypes
    numeric_key = F.unix_date(key) if is_date else F.col(key)
    key_values = wanted.select(key).dropna()
    min_max_aggs = F.min(numeric_key), F.max(numeric_key)
    min_key, max_key = key_values.agg(*min_max_aggs).first()
    if min_key is None:
        return F.lit(False)
    raw_bucket = F.floor(
        (numeric_key - float(min_key)) * (_RANGE_CELLS / (max_key - min_key + 1))
    )
    bucket = F.greatest(F.lit(0), F.least(raw_bucket, F.lit(_RANGE_CELLS - 1))).cast(
        "int"
    )
    bucket_stats = key_values.groupBy(bucket).agg(*min_max_aggs).collect()
    words = [0] * (_RANGE_CELLS // 32)
    for index, _, _ in bucket_stats:
        words[index // 32] |= 1 << index % 32
    in_bitmap = (
        F.getbit(F.get(long_array(words), F.shiftright(bucket, 5)), bucket % 32) == 1
    )
    bounds = sorted(row[1:] for row in bucket_stats)
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted(indices_by_gap[: _MAX_RANGES - 1])
    to_literal = "date_from_unix_date({})".format if is_date else "{}L".format
    range_predicates = (
        f"{key} >= {to_literal(bounds[start][0])} AND {key} <= {to_literal(bounds[stop - 1][1])}"
        for start, stop in zip(
            [0, *split_points], [*split_points, len(bounds)], strict=True
        )
    )
    return F.expr(" OR ".join(range_predicates)) & in_bitmap


def perhaps_among(wanted: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate on ``key`` from ``wanted``, suited to scattered keys.

    The false positive rate is 1 in 64 for up to four million keys. The filter never exceeds 32 MB.
    """
    num_words = min(max(wanted.count(), 1), _MAX_BITMAP_WORDS)
    word_index = F.expr(f"int(pmod(xxhash64({key}) >> 6, {num_words}))")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    zero_words = wanted.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bit"
    )
    words = (
        zero_words.union(wanted.select(word_index, bit_mask))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    bitmap = materialize(words.agg(sorted_words["bits"].alias("bitmap")))
    return F.get(bitmap.scalar(), word_index).bitwiseAND(bit_mask) != 0
