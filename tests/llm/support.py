"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row salt draw size copies place findings blob_id fingerprint n_words words keys task slot"
).split()

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_prose(seed: int, num_words: int) -> str:
    """Generate sentences from random syllables."""
    rng = Random(seed)
    syllables = "ka lo mi ren tu sha vo pel din or ét ül".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        f"{word}." if n % 12 == 11 else word for n, word in enumerate(words)
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str, parts: int = 2
) -> DataFrame:
    """Create a DataFrame with at most ``parts`` partitions and extra columns to expose name collisions."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    df = spark.createDataFrame(
        pa.Table.from_struct_array(records), spark_schema
    ).coalesce(parts)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 2
) -> DataFrame:
    """Create a single-source documents DataFrame from ``texts``, with ids starting at 0."""
    return table(
        spark,
        [(n, text, "web") for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
        parts,
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component, merging sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
