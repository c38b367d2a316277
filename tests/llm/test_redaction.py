"""Edge-case tests for secret redaction. All credentials here are fake test data."""

from electorate.llm.secret_scan import SecretRule, redact_secrets
from tests.llm.support import make_documents, table
from tests.support.results import collect_sorted


def redacted_texts(docs, ledger_dir, **options):
    redacted = redact_secrets(docs, ledger_dir, mark="#", **options)
    return [text for _, text in collect_sorted(redacted.select("doc_id", "text"))]


def test_merges_nested_and_overlapping_but_not_adjacent_findings(spark, output_dir):
    rules = [SecretRule(pattern, pattern) for pattern in ("abcde", "b", "d", "ef")]
    docs = make_documents(
        spark, ["abcde", "1abcdef2", "bd", "😀b\ufeff😀d\ufeff", "", None]
    )
    expected = ["#", "1#2", "##", "😀#\ufeff😀#\ufeff", "", None]
    assert redacted_texts(docs, output_dir, rules=rules) == expected


def test_redacts_long_text_with_many_secrets(spark, output_dir):
    docs = make_documents(spark, ["é token=abcdef12\n" * 100_000])
    assert redacted_texts(docs, output_dir) == ["é token=#\n" * 100_000]


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, output_dir):
    # Deliberately invalid UTF-8: the first byte starts a four-byte sequence that is never completed.
    raw_docs = table(
        spark, [(1, b"\xf0 a token=abcdef12 end")], "doc_id LONG, raw BINARY"
    )
    docs = raw_docs.selectExpr("doc_id", "string(raw) AS text")
    assert redacted_texts(docs, output_dir) == ["\ufffd a token=# end"]
