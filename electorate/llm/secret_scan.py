"""Incremental secret scanning over versioned texts, deduplicated by content hash.

Each text is identified by its SHA-256 hash (its blob id). A ledger records which rule versions have
been run on each blob and what they found. A scan runs only the missing (blob, rule version) pairs,
once per blob, then joins all findings back to every path that references the blob. The ledger
stores offsets only, never the secrets themselves.
"""

import hashlib
import re
from codecs import BOM_UTF32_BE
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.llm.batches import map_records
from electorate.llm.tables import salted_lookup_join
from electorate.llm.text import let, sanitize_text
from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable

_LEDGER_SCHEMA = (
    "blob_id BINARY, rules ARRAY<STRING>,"
    " found ARRAY<STRUCT<rule: STRING, start: LONG, end: LONG>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, using leftmost non-overlapping matches.

    Attributes:
        kind: The name under which findings are reported.
        pattern: A regular expression. Case folding and classes such as ``\\w`` are ASCII-only.
        group: The capture group containing the secret, or 0 for the whole match.
        min_length: The minimum secret length. Shorter secrets are ignored.
        keywords: Optional lowercase keywords for a case-insensitive prefilter. Every match must
            contain one, because texts without any of them are skipped.
        whole_match: Whether a finding spans the whole match rather than just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keywords: tuple[str, ...] = ()
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier hashed from the definition, so editing a rule triggers a rescan."""
        definition = repr((self.pattern, self.group, self.min_length, self.keywords))
        if self.whole_match:
            definition += " whole"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:8]}"

    def spans(self, text: str, lowercase_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each secret in ``text``, given its ``lowercase_bytes``."""
        if not self.keywords or any(
            keyword.encode() in lowercase_bytes for keyword in self.keywords
        ):
            for match in re.finditer(self.pattern, text, re.ASCII):
                start, end = match.span(self.group)
                if end - start >= self.min_length:
                    yield match.span() if self.whole_match else (start, end)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        keywords=("passw", "secret", "token", "key"),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----(?:[\w+/=:,\s]|-(?!-))*+-----END [A-Z ]+-----",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)@", group=1),
)


def open_ledger(spark: SparkSession, ledger_dir: str) -> VersionedTable:
    """Open the ledger, which stores the rule versions run and their findings per blob and scan."""
    return VersionedTable(spark, ledger_dir, _LEDGER_SCHEMA)


def scan_versions(
    versions_df: DataFrame,
    ledger_dir: str,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan for secrets and return ``path_cols``, ``blob_id`` and ``findings`` for each input row.

    ``versions_df`` must contain ``text`` and ``path_cols``, such as a file name and a revision. The
    ledger in ``ledger_dir`` is created or extended; an interrupted scan leaves it unchanged.
    ``findings`` is an array of ``kind, start, end`` with code point offsets (end exclusive), sorted
    by start and then by position in ``rules``.

    Texts are never truncated, and null text is treated as empty. Rows with null or duplicate paths
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = versions_df.select(
        F.struct(*path_cols).alias("path"), sanitize_text("text").alias("text")
    )
    paths_df = materialize(texts_df.select("path", _blob_id()))
    findings_df = _update_ledger(
        open_ledger(versions_df.sparkSession, ledger_dir), texts_df, paths_df, rules
    )
    return salted_lookup_join(
        paths_df, findings_df, "blob_id", spread_by="path"
    ).select("path.*", "blob_id", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs_df: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets ``scan_versions`` detects with ``mark``, keeping all rows and columns.

    Overlapping findings are replaced by a single mark. Rows without findings are unchanged,
    including those with null text. In redacted rows, invalid UTF-8 bytes become U+FFFD and
    ``n_chars``, if present, is recomputed.
    """
    texts_df = docs_df.select(
        F.struct("doc_id").alias("path"), sanitize_text("text").alias("text")
    )
    paths_df = texts_df.select("path", _blob_id())
    findings_df = _update_ledger(
        open_ledger(docs_df.sparkSession, ledger_dir), texts_df, paths_df, rules
    )
    keyed_df = docs_df.select("doc_id", _blob_id(), F.struct("*").alias("row"))
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs_df.columns:
        length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    return (
        salted_lookup_join(keyed_df, findings_df, "blob_id", spread_by="doc_id")
        .withColumn("text", _redact_findings(sanitize_text("row.text"), mark))
        .select(
            F.when(F.isnull("findings"), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _blob_id() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256)).alias("blob_id")


def _update_ledger(
    ledger: VersionedTable,
    texts_df: DataFrame,
    paths_df: DataFrame,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Add missing scans to the ledger and return ``blob_id, findings`` for blobs with findings."""
    current_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    representatives_df = paths_df.groupBy("blob_id").agg(
        F.min(F.xxhash64("path")).alias("holder")
    )
    scanned_df = (
        ledger.read()
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    pending_versions = F.array_except(current_versions, F.coalesce("seen", F.array()))
    pending_df = materialize(
        representatives_df.join(scanned_df, "blob_id", "left").filter(
            F.size(pending_versions) > 0
        )
    )
    if not pending_df.isEmpty():
        # Join on one representative path per blob so duplicates aren't shuffled to the same task.
        # The pending table is broadcast when it is small.
        keyed_df = texts_df.select(
            F.xxhash64("path").alias("holder"), "text", _blob_id()
        )
        to_scan_df = keyed_df.join(pending_df, ["holder", "blob_id"])
        to_scan_df = to_scan_df.select(
            "blob_id", pending_versions.alias("rules"), "text"
        )
        ledger.merge(
            map_records(
                to_scan_df, partial(_scan_blobs, rules), _LEDGER_SCHEMA
            ).distinct()
        )

    def rank_finding(finding: Column) -> Column:
        rank = F.array_position(current_versions, finding["rule"]).alias("rank")
        kind = F.substring_index(finding["rule"], "@", 1).alias("kind")
        return F.struct(
            finding["start"].alias("start"), rank, finding["end"].alias("end"), kind
        )

    def select_output_fields(finding: Column) -> Column:
        return F.struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        )

    current_findings = F.filter(
        F.transform("found", rank_finding), lambda finding: finding["rank"] > 0
    )
    matches_df = (
        ledger.read()
        .select("blob_id", current_findings.alias("found"))
        .filter("size(found) > 0")
    )
    findings = F.transform(
        F.sort_array(F.flatten(F.collect_list("found"))), select_output_fields
    )
    return materialize(matches_df.groupBy("blob_id").agg(findings.alias("findings")))


def _scan_blobs(rules: Sequence[SecretRule], blobs: Iterator[tuple]) -> Iterator[tuple]:
    rules_by_version = {rule.version: rule for rule in rules}
    for blob_id, versions, text in blobs:
        lowercase_bytes = text.encode().lower()
        findings = [
            (version, *span)
            for version in versions
            for span in rules_by_version[version].spans(text, lowercase_bytes)
        ]
        yield blob_id, versions, findings


def _redact_findings(text: Column, mark: str) -> Column:
    """Join the text segments between ``findings`` with ``mark``, in linear time.

    ``findings`` must be sorted by start. End offsets are sorted independently, and a segment is
    kept only where a start is at or after the previous end, which merges overlapping findings.
    """
    segment_starts = F.array_prepend(F.sort_array("findings.end"), 0)
    segment_ends = F.array_append("findings.start", F.length(text).cast("long"))

    def join_segments(utf32_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            return F.when(
                start <= end, F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")
            )

        return F.array_join(
            F.zip_with(segment_starts, segment_ends, extract_segment), mark
        )

    # UTF-32 uses four bytes per code point, so offsets can be located in constant time.
    return F.when(F.isnotnull("findings"), let(F.encode(text, "UTF-32"), join_segments))
