import re
from collections import Counter
from random import Random

import pytest

from electorate.llm import quality
from electorate.llm.queries import quality_verdicts, read_table
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents, random_prose, table
from tests.support.results import collect_sorted
from tests.support.session import sample_data_dir

CLEAN_TEXT = random_prose(0, 50)

# Deliberately low-quality test texts. Each fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": random_prose(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {'again ' * 51}",
    "repeated_lines": f"{random_prose(0, 200)}\n" + "menu\n" * 4,
    "symbols": f"{CLEAN_TEXT}######",
    "word_length": " ".join(random_prose(n, 6).replace(" ", "") * 2 for n in range(50)),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(map(str, range(1_000, 1_050))),
    "book_length": random_prose(1, 100_001),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + i
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        f"{CLEAN_TEXT} {'again ' * 50}",
        f"{CLEAN_TEXT}#####",
        "### ###",
    ]
    return quality.build_rule_ledger(
        make_documents(spark, texts), f"{tmp_path_factory.mktemp('rules')}/new"
    )


def test_metrics_match_brute_force(spark, output_dir):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "\r\n", "\x0b", "\xa0", "😀", "<|", "A "]
    texts = [None, *("".join(rng.choices(fragments, k=n % 60)) for n in range(400))]
    actual = quality.build_rule_ledger(make_documents(spark, texts), output_dir).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_sorted(actual) == [
        (n, *reference_metrics(text or "")) for n, text in enumerate(texts)
    ]


def test_hash_collisions_are_not_counted_as_repeated_phrases(spark, output_dir):
    # With this many distinct phrases, a 32-bit hash has about 30 colliding pairs.
    text = " ".join(f"w{n}" for n in range(500_000))
    actual = quality.build_rule_ledger(
        make_documents(spark, [text, f"{text} w7 w8 w9"]), output_dir
    )
    assert collect_sorted(actual.select("doc_id", "n_repeat_words")) == [(0, 0), (1, 6)]


def test_each_rule_sets_its_own_bit_and_accepts_texts_at_threshold(ledger):
    bitmasks = [
        mask for _, mask in collect_sorted(ledger.select("doc_id", "failed_rules"))
    ]
    assert bitmasks == [
        *(1 << bit for bit in range(len(quality.RULES))),
        0,
        0,
        0,
        0b1001,
    ]


def test_policy_comparison_and_ablations_require_only_ledger(ledger):
    comparison = quality.compare_policies(
        ledger, [quality.BASE_POLICY, quality.PROSE_POLICY]
    )
    assert collect_sorted(comparison.select("version", "kept_documents")) == [
        (1, 9),
        (2, 4),
    ]
    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert ablations["symbols"][1:] == (True, 2, 52, 1, 50)
    assert ablations["book_length"][1:] == (False, 1, 100_001, 1, 100_001)


def test_filter_preserves_accepted_rows_without_python_udf_or_shuffle(spark):
    rows = [
        (1, CLEAN_TEXT, None),
        (1, CLEAN_TEXT, None),
        (None, CLEAN_TEXT, "a"),
        (2, None, "a"),
        (3, "", "a"),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    accepted = quality.filter_accepted(docs)
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(accepted) == collect_sorted(docs.filter("length(text) > 0"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (
        plan.count("xxhash64")
        == plan.count("array_remove")
        == plan.count("flatten")
        == 1
    )


def test_verdicts_agree_with_sample_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    labeled_verdicts = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = labeled_verdicts.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    acceptance_rates = dict(collect_sorted(outcomes.groupBy("quality").avg("kept")))
    assert acceptance_rates[1] > 0.995 and acceptance_rates[0] < 0.01


def test_handles_empty_input_and_rejects_unknown_rules(spark, output_dir):
    empty_ledger = quality.build_rule_ledger(make_documents(spark, []), output_dir)
    assert {
        row.failed_documents
        for row in quality.compute_rule_ablations(empty_ledger).collect()
    } == {0}
    with pytest.raises(ValueError):
        quality.QualityPolicy(3, ("too_dull",))
