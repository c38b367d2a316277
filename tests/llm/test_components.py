from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from electorate.llm.components import connected_components
from electorate.llm.tables import salted_lookup_join
from tests.llm.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    reference_connected_components,
    table,
)
from tests.support.results import collect_sorted


def test_chain_star_and_random_graphs_match_reference_across_partitions(
    spark, configure
):
    configure(NO_BROADCASTS | NO_COALESCING)
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(9_999, leaf) for leaf in range(1_000, 1_400)]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(250)
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    actual = connected_components(
        table(spark, edges, "a LONG, b LONG", 8).select("a", "b")
    )

    assert collect_sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_string_nodes_with_self_loops_duplicate_edges_and_null_endpoints(spark):
    edges = [("b", "a"), ("a", "b"), ("é", "b"), ("x", "x"), ("y", None), (None, None)]
    actual = connected_components(
        table(spark, edges, "a STRING, b STRING").select("a", "b")
    )
    assert collect_sorted(actual) == [("b", "a"), ("é", "a")]


def test_salted_lookup_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(NO_BROADCASTS | NO_COALESCING)
    facts = spark.range(8_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    lookup = spark.range(4_000).selectExpr("nullif(id, 0) AS key", "-id AS name")

    joined = (
        salted_lookup_join(facts, lookup, "key", "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert sorted(row.id for row in joined) == list(range(8_000))
    assert all(
        row.name == (-(row.key or 0) if (row.key or 0) < 4_000 else None)
        for row in joined
    )
    assert len({row.task for row in joined if row.key is None}) >= 4
