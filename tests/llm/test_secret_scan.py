from dataclasses import replace

from electorate.llm.secret_scan import RULES, open_ledger, redact_secrets, scan_versions
from tests.llm.support import NO_BROADCASTS, make_documents, table
from tests.support.results import collect_sorted

# All credentials in this file are fake test data.
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
VERSIONS_SCHEMA = "file STRING, revision LONG, text STRING"


def extract_matches(texts, scanned):
    findings = dict(scanned.select("doc_id", "findings").collect())
    return [
        [(f.kind, text[f.start : f.end]) for f in findings[n]]
        for n, text in enumerate(texts)
    ]


def test_boundary_cases_for_each_secret_kind(spark, output_dir):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    jwt = "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0x.c2lnbmF0dXJl"
    cases = {
        "😀é \"API_Key\" : 'sixsix' passwd=five5": [("assign", "sixsix")],
        "token=ab secret=token=abcdef": [("assign", "token=abcdef")],
        "password\t= tabbed1 ſecret=notascii": [],
        f'token = "{FAKE_HEX_SECRET}"': [
            ("assign", FAKE_HEX_SECRET),
            ("hex", FAKE_HEX_SECRET),
        ],
        f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:19]} {FAKE_HEX_SECRET[:23]} x{FAKE_HEX_SECRET[:24]}X": [
            ("access", FAKE_AWS_ACCESS_KEY),
            ("hex", FAKE_HEX_SECRET[:24]),
        ],
        f"{private_key} {jwt}": [("private_key", private_key), ("web_token", jwt)],
        "db://me:hunter2@host http://host:80/a@b": [("url_password", "hunter2")],
        f"ghp_{'X' * 36} xoxb-madeup-token": [
            ("github", f"ghp_{'X' * 36}"),
            ("slack", "xoxb-madeup-token"),
        ],
        "é " * 500_000 + f"Bearer {'Z' * 20}": [("bearer", "Z" * 20)],
        "": [],
        None: [],
    }
    scanned = scan_versions(make_documents(spark, cases), output_dir)
    assert extract_matches(cases, scanned) == list(cases.values())


def test_scans_only_new_blob_and_rule_version_pairs(spark, output_dir, configure):
    configure(NO_BROADCASTS)

    def scan(rows, rules):
        versions = table(spark, rows, VERSIONS_SCHEMA)
        scanned = scan_versions(versions, output_dir, ["file", "revision"], rules)
        pair_count = (
            open_ledger(spark, output_dir)
            .read()
            .selectExpr("sum(size(rules))")
            .first()[0]
        )
        return (
            collect_sorted(scanned.selectExpr("file", "revision", "size(findings)")),
            pair_count,
        )

    history = [("a", 1, "token=abcdef"), ("a", 2, "gone"), (None, None, "token=abcdef")]
    extended_history = [*history, ("a", 2, "gone"), ("b", 1, "token=abcdefgh")]
    stricter_rules = [replace(RULES[0], min_length=8), *RULES[1:]]
    expected_counts = [(None, None, 1), ("a", 1, 1), ("a", 2, 0)]

    assert scan(history, RULES) == (expected_counts, 2 * len(RULES))
    assert scan(extended_history, RULES) == (
        [*expected_counts, ("a", 2, 0), ("b", 1, 1)],
        3 * len(RULES),
    )
    actual, pair_count = scan(extended_history, stricter_rules)
    assert ([row[2] for row in actual], pair_count) == (
        [0, 0, 0, 0, 1],
        3 * len(RULES) + 3,
    )
    assert scan(history, RULES) == (expected_counts, pair_count)


def test_redaction_changes_only_secrets(spark, output_dir):
    raw_text = f'é token = "{FAKE_HEX_SECRET}" and {FAKE_AWS_ACCESS_KEY}'
    redacted_text = 'é token = "[REDACTED]" and [REDACTED]'
    rows = [
        (1, raw_text, 0),
        (1, raw_text, 0),
        (1, "fine", 77),
        (None, FAKE_HEX_SECRET, None),
        (2, None, None),
    ]
    docs = table(spark, rows, "doc_id LONG, text STRING, n_chars LONG")

    redacted = redact_secrets(docs, output_dir)

    assert redacted.dtypes == docs.dtypes
    assert collect_sorted(redacted.select("doc_id", "text", "n_chars", "findings")) == [
        (None, "[REDACTED]", 10, "extra"),
        (1, "fine", 77, "extra"),
        (1, redacted_text, len(redacted_text), "extra"),
        (1, redacted_text, len(redacted_text), "extra"),
        (2, None, None, "extra"),
    ]


def test_empty_input(spark, output_dir):
    assert scan_versions(make_documents(spark, []), output_dir).isEmpty()
