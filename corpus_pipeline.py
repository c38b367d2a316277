"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from electorate.llm import mixing, quality, queries, secret_scan, simhash
from electorate.session import materialize, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by the prose quality policy. Drops null and empty texts; does not deduplicate."""
    return quality.filter_accepted(docs, quality.PROSE_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Drops rows with a null id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Keeps all rows; those without secrets are unchanged."""
    return secret_scan.redact_secrets(docs, new_scratch_path(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match round-robin source weights of 1, 2, 3. Null counts as a source.

    An upsampled document keeps its id and appears at most three times.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.mix_documents(
        docs, mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, and return the position of each piece."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
