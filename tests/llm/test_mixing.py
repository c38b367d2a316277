from collections import Counter

import pytest

from electorate.llm import mixing
from electorate.session import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, NO_BROADCASTS, make_documents, table
from tests.support.results import collect_sorted


def reference_targets(sizes, weights, budget):
    """Compute per-source targets, capping and redistributing until none exceeds its limit."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        size_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if size_per_weight * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: size_per_weight * weights[name] for name in uncapped}
        capped |= newly_capped
    return capped


def test_nested_budgets_match_sorted_cutoff_with_skewed_source(spark, configure):
    configure(NO_BROADCASTS)
    source_expr = (
        "CASE WHEN id < 90 THEN 'Z' WHEN id < 2000 THEN 'é' WHEN id < 8000 THEN 'a' END"
    )
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "repeat('w ', int(id % 17)) AS text"
    )
    sizes = mixing.document_sizes(docs)
    totals = dict(collect_sorted(sizes.groupBy("source").sum("size")))
    plan = mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes), [0.1, 1, 5])

    previous_counts = Counter()
    for budget in (0.1, 1, 5):
        mix = sorted(
            mixing.with_copy_counts(sizes, plan, budget).collect(),
            key=lambda row: row.draw,
        )
        for name, target in reference_targets(
            totals, {"Z": 1, "a": 2, "é": 3, None: 1}, budget
        ).items():
            source_rows = [row for row in mix if row.source == name]
            copies = [row.copies for row in source_rows]
            assert source_rows[0].target == pytest.approx(target)
            assert (
                abs(sum(row.size * row.copies for row in source_rows) - target)
                <= 16 / 2 + 0.5
            )
            assert copies == sorted(copies, reverse=True) and copies[0] <= min(
                3, copies[-1] + 1
            )
        current_counts = Counter({row.doc_id: row.copies for row in mix})
        assert previous_counts <= current_counts
        previous_counts = current_counts


def test_mix_upsamples_or_drops_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", None), (2, None, None)]
    rows += [(3, "w " * 300_000, "unweighted"), (4, "", "blank")]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = [
        (None, 1.0),
        (None, 1.0),
        ("blank", 1.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    sizes = mixing.document_sizes(docs)

    plan = mixing.plan_mix(sizes, table(spark, weights, "source STRING, weight DOUBLE"))
    mixed = materialize(mixing.mix_documents(docs, plan))

    assert collect_sorted(plan.select("source", "source_size", "target")) == [
        (None, 5, 15.0),
        ("blank", 0, 0.0),
        ("unweighted", 300_000, 0.0),
    ]
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted(mixed)) == Counter(
        3 * collect_sorted(docs.filter("source IS NULL"))
    )


def test_empty_input(spark):
    sizes = mixing.document_sizes(make_documents(spark, []))
    plan = mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    assert mixing.with_copy_counts(sizes, plan).isEmpty()
