"""Queries that run each corpus operator on its full input table with production settings."""

import zlib
from collections.abc import Iterator
from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.llm import (
    mixing,
    quality,
    secret_scan,
    simhash,
    url_filter,
    vector_search,
)
from electorate.llm.batches import map_records
from electorate.llm.chat import TAGGED_TEMPLATE, format_conversations, parse_tagged
from electorate.llm.html.extraction import extract_main_text, train_labeller
from electorate.llm.packing import DEFAULT_PACKING, pack_documents, unpack_pieces
from electorate.llm.shards import ShardLayout, write_shards
from electorate.llm.tokenization import Encoder
from electorate.llm.url_filter import ALLOW, BLOCK, UrlRule
from electorate.session import resolve_output_folder
from electorate.sources.extract import table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for every 20th vector.

    Components are first quantized to units of 1/64.
    """
    # Unlike ``floor``, this preserves NaN and infinite components.
    quantized = "transform(embedding, x -> rint(64D * x) - int(rint(64D * x) > 64D * x)) AS embedding"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr("vec_id", quantized)
    index = vector_search.build_index(vectors)
    neighbours = vector_search.top_k(index, vectors.filter("vec_id % 20 = 0"), k)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base kinds.

    Base findings span the whole match, so a finding for an assignment starts at the variable name.
    Reusing the ``output_dir`` of an earlier call scans only new texts.
    """
    ledger_path = f"{resolve_output_folder(spark, output_dir)}/secret_ledger"
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_versions(docs, ledger_path, rules=rules)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix with round-robin source weights 1, 2, 3."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    return mixing.with_copy_counts(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and compute digests from the resulting examples to verify the round trip.

    Turns are parsed from the markup, and loss text is extracted using the spans. The sections of a
    split conversation are hashed incrementally, in order.
    """

    def compute_digests(examples: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_examples in groupby(examples, itemgetter(0)):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in conv_examples:
                formatted_chars += len(text)
                for turn in parse_tagged(text):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in filter(itemgetter("has_loss"), spans):
                    loss_text = TAGGED_TEMPLATE.unescape(
                        text[span["text_start"] : span["text_end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    examples = format_conversations(turns)
    split_examples = examples.filter("is_split").repartition("conv_id")
    sorted_sections = split_examples.sortWithinPartitions("conv_id", "section", "part")
    schema = (
        "conv_id LONG, n_turns LONG, turns_sha256 STRING,"
        " loss_chars LONG, loss_sha256 STRING, formatted_chars LONG"
    )
    unsplit_digests, split_digests = (
        map_records(df.select("conv_id", "text", "spans"), compute_digests, schema)
        for df in (examples.filter("NOT is_split"), sorted_sections)
    )
    return unsplit_digests.union(split_digests)


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rule ledger for all documents and evaluate the base and prose policies on it."""
    ledger_path = f"{resolve_output_folder(spark, output_dir)}/quality_ledger"
    return quality.build_rule_ledger(
        read_table(spark, data_dir, "documents"), ledger_path
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        quality.PROSE_POLICY.accepts().alias("kept"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after packing, with a checksum of its token ids."""
    return pack_into_pieces(read_table(spark, data_dir, "documents"))


def pack_into_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack ``docs`` and return one row per piece, with the CRC-32 of its token ids as uint32."""
    encoder = Encoder(vocabulary)
    dtype = encoder.dtype

    def explode_pieces(sequences: Iterator[tuple]) -> Iterator[dict]:
        for sequence_id, pieces, tokens in sequences:
            for piece, ids in unpack_pieces(pieces, tokens, dtype):
                checksum = zlib.crc32(ids.astype("<u4"))
                yield piece | {"ids_crc32": checksum, "sequence_id": sequence_id}

    return map_records(
        pack_documents(docs, encoder).select("sequence_id", "pieces", "tokens"),
        explode_pieces,
        "doc_id LONG, start LONG, length LONG, ids_crc32 LONG, doc_tokens LONG,"
        " sequence_id LONG, offset LONG",
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents, write them as binary shards in training order, and return the index."""
    encoder = Encoder()
    sequences = pack_documents(read_table(spark, data_dir, "documents"), encoder)
    layout = ShardLayout(DEFAULT_PACKING.length, encoder.dtype.str)
    return write_shards(
        sequences, f"{resolve_output_folder(spark, output_dir)}/shards", layout
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, by matching rule or as an alias of a blocked URL."""
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)
