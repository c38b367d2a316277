"""Mix sources to target weights using hash thresholds, without sorting documents.

Each source contributes all of its documents once per full epoch in its target, plus one extra copy
of those whose hash is below a threshold. A histogram of word counts by hash bucket locates the
bucket containing the threshold, and only that bucket is refined. All budgets use the same hash
order, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.llm.tables import salted_lookup_join
from electorate.llm.text import sanitize_text, split_words
from electorate.operators.ordering import before
from electorate.session import materialize

MAX_EPOCHS = 3

_HASH_BITS = 60
_BUCKET_BITS = 12


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's word count and sampling hash as ``doc_id, source, size, draw``.

    Texts are never truncated, and a null text has size 0. A null source is a separate source. Rows
    with the same id are all counted and are sampled together; rows without an id are hashed by
    text. Other columns are ignored, and empty input produces empty output at every step.
    """
    size = F.size(split_words(sanitize_text("text"))).cast("long").alias("size")
    return materialize(docs.select("doc_id", "source", size, _sampling_hash()))


def assign_round_robin_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, repeating ``cycle`` over sources in code point order, null last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(weight) for weight in cycle]), position % len(cycle))
    return sizes.select("source").distinct().select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return ``budget, source, source_size, target, epochs, threshold`` per budget and source.

    A budget is a multiple of the total word count in ``sizes`` and is allocated to sources by
    ``weight``. Each source is capped at ``max_epochs``, with the excess redistributed to the others
    by weight. Multiple weights for a source are summed, and a source without a positive total
    contributes nothing. Documents are never split, so a source deviates from its target by at most
    half the size of the document at its threshold.
    """
    targets = materialize(_compute_targets(sizes, weights, budgets, max_epochs))
    thresholds = _find_thresholds(
        sizes, targets.filter("missing > 0").select("budget", "source", "missing")
    )
    grouped = targets.unionByName(thresholds, allowMissingColumns=True).groupBy(
        "budget", "source"
    )
    columns = ("source_size", "target", "epochs", "threshold")
    return materialize(
        grouped.agg(*(F.zeroifnull(F.max(name)).alias(name) for name in columns))
    )


def with_copy_counts(
    sizes: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Join ``plan`` on source and add ``copies``, each document's number of copies in the mix."""
    joined = salted_lookup_join(
        sizes, plan.filter(F.col("budget") == budget), "source", spread_by="draw"
    )
    return joined.withColumn(
        "copies", F.expr("zeroifnull(epochs + int(draw < threshold))")
    )


def mix_documents(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Sample and repeat the rows of ``docs`` according to ``plan``, preserving all columns.

    Each epoch is a separate scan, so copies of a document land in different partitions and
    therefore in different training sequences.
    """
    rows = with_copy_counts(
        docs.select("source", _sampling_hash(), F.struct("*").alias("row")),
        plan,
        budget,
    )
    max_passes = F.max(F.expr("epochs + int(threshold > 0)"))
    n_passes = plan.filter(F.col("budget") == budget).agg(max_passes).first()[0] or 1
    epochs = (
        rows.filter(F.col("copies") > epoch).select("row.*")
        for epoch in range(n_passes)
    )
    return reduce(DataFrame.union, epochs)


def _sampling_hash() -> Column:
    fallback_key = F.when(F.col("doc_id").isNull(), F.col("text"))
    hashed = F.xxhash64(F.lit("mix"), "doc_id", fallback_key)
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("draw")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's target, full epochs and remaining word count (``missing``).

    This is water-filling: sources reach their caps in order of cap per unit weight. Each position
    in that order gives a candidate rate (``offer``), the remaining words per unit weight if all
    earlier sources are capped. Redistribution converges to the highest of these rates.
    """
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    budget_words = F.col("budget") * F.sum("source_size").over(budget_window)
    remaining_words = budget_words - F.zeroifnull(
        F.sum(cap).over(before(ordered_window))
    )
    remaining_weight = F.sum(weight).over(budget_window) - F.zeroifnull(
        F.sum(weight).over(before(ordered_window))
    )
    rates = sources.withColumn(
        "offer", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    target = F.least(
        cap.cast("double"), weight * F.zeroifnull(F.max("offer").over(budget_window))
    )
    return rates.select(
        "budget", "source", "source_size", target.alias("target")
    ).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS missing",
    )


def _find_thresholds(sizes: DataFrame, searches: DataFrame) -> DataFrame:
    """Refine each boundary bucket to a single hash, and include it if that is closer to target."""
    same_source = F.col("source").eqNullSafe(F.col("searched"))
    shift = _HASH_BITS - _BUCKET_BITS
    searches = searches.withColumnRenamed("source", "searched")
    boundary = _find_boundary_bucket(
        _histogram(sizes, shift).join(searches, same_source)
    )
    while not boundary.filter("NOT is_single").isEmpty():
        searches = boundary.selectExpr(
            "budget", "source AS searched", "missing", "bucket AS wide"
        )
        bucket_docs = sizes.join(
            searches, same_source & (F.shiftright("draw", shift) == F.col("wide"))
        )
        shift -= _BUCKET_BITS
        boundary = _find_boundary_bucket(
            _histogram(bucket_docs, shift, "budget", "missing")
        )
    threshold = f"shiftleft(bucket + int(2 * missing >= words), {shift}) AS threshold"
    return boundary.selectExpr("budget", "source", threshold)


def _histogram(sizes: DataFrame, shift: int, *keys: str) -> DataFrame:
    return sizes.groupBy(
        "source", *keys, F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )


def _find_boundary_bucket(histogram: DataFrame) -> DataFrame:
    """Find the bucket where the running word count exceeds ``missing``, and the remainder in it."""
    window = Window.partitionBy("budget", "source").orderBy("bucket")
    remaining_words = (
        F.col("missing") - F.zeroifnull(F.sum("words").over(before(window)))
    ).alias("missing")
    buckets = histogram.select(
        "budget", "source", "bucket", "words", "is_single", remaining_words
    )
    return materialize(buckets.filter("missing >= 0 AND missing < words"))
