"""Rule-based quality filtering over text metrics that are computed once and stored in a ledger.

The ledger table holds each document's metrics and a bitmask of failed rules. A policy is a mask
over those bits, so applying a new policy or running a rule ablation never rescans the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import create_work_folder
from airtally.llm.tables import sanitize_text, with_struct_fields
from airtally.llm.tasks import make_batch_udf
from airtally.llm.words import TokenizedBatch

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words whose cased letters are all capitals",
    "n_echo_words": "words equal to the word before them",
    "n_repeat_words": "words in windows of three words that the text has more than once",
    "n_broken_chars": "replacement characters, left by wrong decoding",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_bullet_lines": "such lines that begin with a bullet",
    "n_cut_lines": "such lines that end in an ellipsis",
}


def _exceeds_percent(percent: int, count_col: str, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


# Failure condition for each rule. A rule's bit index is its position here, and stored ledgers
# depend on it: append new rules at the end, and use a new name when changing a threshold.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: _exceeds_percent(50, "n_repeat_words", "n_words"),
    "symbols": lambda: _exceeds_percent(10, "n_symbols", "n_words"),
    "repeated_lines": lambda: _exceeds_percent(50, "n_dup_lines", "n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 15 * F.col("n_words"),
    "few_letters": lambda: 100 * F.col("n_letter_words") < 70 * F.col("n_words"),
    "shouting": lambda: _exceeds_percent(60, "n_capital_words", "n_words"),
    "stuttering": lambda: _exceeds_percent(25, "n_echo_words", "n_words"),
    "bullets": lambda: _exceeds_percent(90, "n_bullet_lines", "n_lines")
    & (F.col("n_lines") > 2),
    "teasers": lambda: _exceeds_percent(30, "n_cut_lines", "n_lines")
    & (F.col("n_cut_lines") > 2),
    "garbled": lambda: _exceeds_percent(1, "n_broken_chars", "word_chars"),
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass. Each version permanently identifies one rule set."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(rule_mask(*self.rules))


LENGTH_AND_REPETITION = Policy(1, ("too_short", "repeated_phrases"))
CLEAN_PROSE = Policy(
    2,
    (
        *LENGTH_AND_REPETITION.rules,
        *("symbols", "repeated_lines", "short_words", "long_words", "few_letters"),
        *("shouting", "stuttering", "bullets", "teasers", "garbled"),
    ),
)


def write_ledger(
    docs: DataFrame, path: str | None = None, text: str = "text"
) -> DataFrame:
    """Write and return ``doc_id``, the :data:`MEASUREMENTS` and ``failure_bits`` for every row.

    ``path`` must not exist, and defaults to a folder on shared storage. Null or empty text has 0
    for every metric and fails only ``too_short``. Duplicate rows and null ids are preserved, and
    empty input produces an empty ledger.
    """
    spark = docs.sparkSession
    metrics_udf = make_batch_udf(
        _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    failure_bits = sum(
        F.when(condition(), rule_mask(name)).otherwise(0)
        for name, condition in RULES.items()
    )
    ledger = with_struct_fields(docs, metrics_udf(sanitize_text(text))).select(
        "doc_id", *MEASUREMENTS, failure_bits.cast("long").alias("failure_bits")
    )
    path = path or create_work_folder(spark, "ledger").path
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def with_verdict(ledger: DataFrame, policy: Policy = CLEAN_PROSE) -> DataFrame:
    """Evaluate ``policy`` and add ``kept``, ``failed_rules`` (rule names) and ``policy_version``."""
    failed_rules = (
        F.when(_fails_rule(policy.failures(), rule), rule) for rule in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CLEAN_PROSE
) -> DataFrame:
    """Compute how much data is retained when each rule alone is toggled in or out of the policy.

    Returns ``rule``, ``in_policy``, the ``failing`` document count, and ``kept_documents`` and
    ``kept_words`` after the toggle. The ledger is pre-aggregated by ``failure_bits``, so a single
    scan covers all rules. An empty ledger produces no rows.
    """
    totals_by_mask = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_to_bit = F.map_from_arrays(
        F.lit(list(RULES)), F.lit([rule_mask(rule) for rule in RULES])
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    policy_mask = rule_mask(*policy.rules)
    is_kept = failure_bits.bitwiseAND(rule_bit.bitwiseXOR(policy_mask)) == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        totals_by_mask.select("*", F.explode(rule_to_bit).alias("rule", "bit"))
        .groupBy("rule", (rule_bit.bitwiseAND(policy_mask) != 0).alias("in_policy"))
        .agg(
            sum_if("documents", failure_bits.bitwiseAND(rule_bit) != 0).alias(
                "failing"
            ),
            sum_if("documents", is_kept).alias("kept_documents"),
            sum_if("words", is_kept).alias("kept_words"),
        )
    )


def _fails_rule(failure_bits: Column, rule: str) -> Column:
    return failure_bits.bitwiseAND(rule_mask(rule)) != 0


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = TokenizedBatch.words(texts)
    lines = TokenizedBatch.lines(texts)

    def count_matching(tokens: TokenizedBatch, pattern: str):
        return tokens.total(
            tokens.each(pc.match_substring_regex(tokens.distinct, pattern))
        )

    def count_chars(pattern: str):
        return words.total(
            words.each(pc.count_substring_regex(words.distinct, pattern))
        )

    metrics = {
        "n_words": words.total(),
        "word_chars": words.total(words.each(pc.utf8_length(words.distinct))),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_letter_words": count_matching(words, r"\pL"),
        "n_capital_words": words.total(words.each(pc.utf8_is_upper(words.distinct))),
        "n_echo_words": words.total(words.echoes()),
        "n_repeat_words": words.total(words.in_repeated_window(3)),
        "n_broken_chars": count_chars("�"),
        "n_lines": lines.total(),
        "n_dup_lines": lines.total(lines.seen_before()),
        "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]\s"),
        "n_cut_lines": count_matching(lines, r"(\.\.\.|…)\s*$"),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )
