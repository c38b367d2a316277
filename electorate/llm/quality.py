"""Quality rules, kept as a ledger of measurements and failure bits.

Each text is measured once and every rule sets one bit. Which failures reject a document is a
versioned policy, so a new policy, or the question what a rule costs, reads only the small ledger.
All of it is built-in SQL functions, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.llm.text import WORD_PATTERN, let, sanitize_text, split_words

# When a document fails each rule. A rule's position is its bit in stored ledgers, so only append.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "digits": "100 * n_digits > 30 * word_chars",
    "book_length": "n_words > 100000",
}

_NGRAM_SIZE = 3
_START_BITS = 32


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules whose failure rejects a document."""

    version: int
    enforced: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.enforced) - RULES.keys():
            raise ValueError(f"Unknown quality rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """The bits of a ledger row's ``failed_rules`` that count under this policy."""
        mask = sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.enforced)
        return F.col("failed_rules").bitwiseAND(mask)

    def accepts(self) -> Column:
        """Whether a ledger row passes."""
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.enforced,
        "repeated_lines",
        "symbols",
        "word_length",
        "capitals",
        "digits",
    ),
)


def build_rule_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """Store ``doc_id``, the measurements and ``failed_rules`` in the new ``folder``; read it back.

    Every row of ``docs`` gets one ledger row, also a repeated one or one without an id. Texts of
    any length are measured whole. A null text is empty, and so too short. Other columns are
    ignored, and no documents give an empty ledger.
    """
    ledger = _evaluate_rules(docs, F.col("doc_id"))
    ledger.write.parquet(folder)
    return docs.sparkSession.read.schema(ledger.schema).parquet(folder)


def filter_accepted(docs: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ledger row ``policy`` accepts.

    The ledger row stays beside its text here, which saves joining the two.
    """
    return (
        _evaluate_rules(docs, F.struct("*").alias("row"))
        .filter(policy.accepts())
        .select("row.*")
    )


def compare_policies(ledger: DataFrame, policies: Sequence[QualityPolicy]) -> DataFrame:
    """``version, kept_documents, kept_words`` for each policy."""
    outcomes = (
        F.struct(
            F.lit(policy.version).alias("version"),
            *_conditional_totals("kept", policy.accepts()),
        )
        for policy in policies
    )
    return _aggregate_outcomes(ledger, list(outcomes))


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """For each ``rule``: whether it is ``enforced``, what fails it, and what it alone decides.

    The ``decided`` documents and words would return if an enforced rule were dropped, or go if
    another one were enforced.
    """

    def outcome(bit: int, rule: str) -> Column:
        failed = F.col("failed_rules").bitwiseAND(1 << bit) != 0
        otherwise_clean = policy.violations().bitwiseAND(~(1 << bit)) == 0
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.enforced).alias("enforced"),
            *_conditional_totals("failed", failed),
            *_conditional_totals("decided", failed & otherwise_clean),
        )

    return _aggregate_outcomes(
        ledger, [outcome(bit, rule) for bit, rule in enumerate(RULES)]
    )


def _aggregate_outcomes(ledger: DataFrame, outcomes: list[Column]) -> DataFrame:
    """A row for each of ``outcomes``, which add up the distinct patterns of failure bits."""
    patterns = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return patterns.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _conditional_totals(name: str, condition: Column) -> list[Column]:
    return [
        F.zeroifnull(F.sum(F.when(condition, F.col(unit)))).alias(f"{name}_{unit}")
        for unit in ("documents", "words")
    ]


def _evaluate_rules(docs: DataFrame, carried: Column) -> DataFrame:
    """``carried``, the measurements and ``failed_rules``."""
    text = F.col("text")
    views = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Little of prose is left here, so counting kinds of characters in it is cheap.
        "unusual": F.regexp_replace(text, "[a-z ]+", ""),
        "keys": F.sort_array(
            let(F.transform("words", lambda w: F.xxhash64(w)), _ngram_keys)
        ),
        "counts": F.array(_quality_metrics()),
    }
    rows = docs.select(carried, sanitize_text("text").alias("text"))
    for name, view in views.items():
        rows = rows.withColumn(name, view)
    # An outer generator keeps the optimizer from copying the measuring into every rule and filter.
    measured = rows.select("*", F.inline_outer("counts")).drop("text", *views)
    bits = (
        F.expr(f"IF({fails}, {1 << bit}L, 0L)")
        for bit, fails in enumerate(RULES.values())
    )
    return measured.withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def _quality_metrics() -> Column:
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("unusual", F.lit("[0-9]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            _candidate_repeated_ngrams(F.col("words"), F.col("keys")),
            _count_repeated_words,
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ngram_keys(word_hashes: Column) -> Column:
    """A number for every window of consecutive words: its hash, and in the low bits its start."""

    def key(hashed: Column, start: Column) -> Column:
        # Each place in the window contributes other bits of its word's hash, so order matters.
        for i in range(1, _NGRAM_SIZE):
            hashed = hashed.bitwiseXOR(
                F.shiftright(F.get(word_hashes, start + i), 8 * i)
            )
        return F.shiftleft(hashed, _START_BITS).bitwiseOR(start.cast("long"))

    count = F.greatest(F.size(word_hashes) - _NGRAM_SIZE + 1, F.lit(0))
    # An array that is known to hold no null is sorted as primitive numbers.
    return F.transform(
        F.slice(word_hashes, 1, count), lambda h, i: F.zeroifnull(key(h, i))
    )


def _candidate_repeated_ngrams(found: Column, keys: Column) -> Column:
    """The phrases whose hash occurs twice in the sorted ``keys``, with equal ones side by side.

    Only these few are spelled out. They are in order already unless hashes collide, so sorting them
    takes one pass even in a text that is all repeats.
    """

    def shares_hash(key: Column, place: Column) -> Column:
        before, after = (key.bitwiseXOR(F.get(keys, place + i)) for i in (-1, 1))
        return (F.shiftright(before, _START_BITS) == 0) | (
            F.shiftright(after, _START_BITS) == 0
        )

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        phrase = F.concat_ws(
            " ", *(F.get(found, start + i) for i in range(_NGRAM_SIZE))
        )
        hashed = F.shiftright(key, _START_BITS)
        return F.struct(
            hashed.alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    return F.sort_array(F.transform(F.filter(keys, shares_hash), spelled))


def _count_repeated_words(suspects: Column) -> Column:
    """How many words lie in a phrase that occurs twice. The texts decide, not their hashes."""

    def has_twin(entry: Column, place: Column) -> Column:
        before, after = (F.get(suspects, place + i)["phrase"] for i in (-1, 1))
        return (entry["phrase"] == before) | (entry["phrase"] == after)

    def positions(entry: Column) -> Column:
        return F.array(*(entry["start"] + i for i in range(_NGRAM_SIZE)))

    repeated = F.filter(suspects, has_twin)
    return F.size(F.array_distinct(F.flatten(F.transform(repeated, positions))))
