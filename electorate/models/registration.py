"""Impute missing registration times.

User ids are assigned in registration order, so an account's registration time can be estimated
from neighbouring ids. The model is a piecewise linear curve from id to time through the medians of
small groups of neighbours. Its size grows with the number of accounts, so it is kept in a
DataFrame rather than in driver memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.operators.ordering import with_range_blocks, with_running_sums
from electorate.operators.skew import prepare_skew_join_lookup
from electorate.session import materialize

_NEIGHBOURS = 15
_TEST_SPLIT_MODULUS = 5


def estimate_registrations(accounts: DataFrame) -> DataFrame:
    """Add ``split`` and ``estimated_registration`` to ``user_id, registration, first_edit`` rows.

    Accounts with no edits are dropped. Those with a known registration and an id divisible by
    five are held out as ``test``; the model is fitted on the ``train`` rows only.
    """
    split = F.expr(f"""CASE
        WHEN registration IS NULL THEN 'unknown'
        WHEN user_id % {_TEST_SPLIT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END""")
    editors = materialize(
        accounts.filter("first_edit IS NOT NULL")
        .select("user_id", split.alias("split"), "registration", "first_edit")
        .selectExpr(
            "*",
            "unix_seconds(first_edit) AS by_edit",
            "IF(split = 'train', unix_seconds(registration), NULL) AS target",
            "int(split = 'train') AS examples",
        )
    )
    # Bucket the gap between the two estimates by signed log2 and pick the more accurate per bucket.
    gap_bucket = F.expr("int(sign(by_edit - by_id) * log2(abs(by_edit - by_id) + 1))")
    estimates = materialize(_with_estimate_by_id(editors).withColumn("gap", gap_bucket))
    best_by_gap = estimates.groupBy("gap").agg(
        F.expr(
            "sum(abs(by_edit - target)) < sum(abs(by_id - target)) AS edit_is_closer"
        )
    )
    return estimates.join(best_by_gap, "gap").selectExpr(
        "user_id",
        "split",
        "registration",
        "first_edit",
        "timestamp_seconds(IF(edit_is_closer, by_edit, by_id)) AS estimated_registration",
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the test-set MAE in seconds of the model and the first-edit baseline."""

    def mean_absolute_error(estimate_col: str) -> str:
        return f"avg(abs(unix_seconds({estimate_col}) - unix_seconds(registration)))"

    return estimates.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        f"{mean_absolute_error('estimated_registration')} AS model_error",
        f"{mean_absolute_error('first_edit')} AS first_edit_error",
    )


def _with_estimate_by_id(editors: DataFrame) -> DataFrame:
    """Add ``by_id``, the registration time interpolated from the user id.

    Outside the curve's range, use the first edit time, clamped to the nearest knot's time.
    """
    ranked = materialize(
        with_running_sums(
            with_range_blocks(editors, "user_id"), [], "user_id", ["examples"]
        )
    )
    median_id = F.get(
        F.sort_array(F.collect_list("user_id")), F.expr("int(count(*) / 2)")
    )
    knots = (
        ranked.filter("target IS NOT NULL")
        .groupBy(F.expr(f"examples_before DIV {_NEIGHBOURS} AS knot"))
        .agg(
            median_id.cast("decimal(20, 0)").alias("id"),
            F.median("target").alias("time"),
        )
    )
    # A segment runs from one group's median to the next. The last group may be incomplete.
    group = f"examples_before DIV {_NEIGHBOURS}"
    offset = f"examples_before % {_NEIGHBOURS}"
    group_size = f"least({_NEIGHBOURS}, examples_total - examples_before + {offset})"
    segment = F.expr(f"{group} + int({offset} > {group_size} DIV 2)")
    by_id = F.expr("""bigint(CASE
        WHEN below IS NULL THEN least(by_edit, above.time)
        WHEN above IS NULL THEN greatest(by_edit, below.time)
        ELSE below.time + (above.time - below.time) * ((user_id - below.id) / (above.id - below.id))
        END)""")
    lower_knots = knots.selectExpr("knot + 1 AS segment", "struct(id, time) AS below")
    upper_knots = knots.selectExpr("knot AS segment", "struct(id, time) AS above")
    return (
        ranked.withColumn("segment", segment)
        .join(
            prepare_skew_join_lookup(lower_knots.join(upper_knots, "segment", "full")),
            "segment",
            "left",
        )
        .select(*editors.columns, by_id.alias("by_id"))
    )
