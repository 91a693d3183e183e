"""Test the quality ledger's failure bitmasks, filtering policies and rule ablations."""

import pytest

from airtally.llm.quality_rules import (
    CLEAN_PROSE,
    LENGTH_AND_REPETITION,
    MEASUREMENTS,
    RULES,
    Policy,
    compute_rule_ablations,
    rule_mask,
    with_verdict,
    write_ledger,
)
from airtally.llm.queries import read_corpus_table, quality_rule_verdicts
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_sorted_rows

WORDS = prose(7).split()

# Synthetic texts that each fail exactly one rule.
FAILING_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS + WORDS[:41]),
    "symbols": " ".join(f"{word}#" for word in WORDS),
    "repeated_lines": "\n".join([" ".join(WORDS), *["again"] * 4]),
    "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
    "long_words": " ".join(word * 4 for word in WORDS),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "bullets": "\n".join(f"• {prose(n, 30)}" for n in range(3)),
    "teasers": "\n".join(f"{prose(n, 30)}.." for n in range(3)),
    "garbled": " ".join(WORDS).replace("k", "�"),
}
PASSING_TEXTS = [" ".join(WORDS[:50]), " ".join(WORDS + WORDS[:40])]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules") / "ledger")
    texts = [*FAILING_TEXTS.values(), *PASSING_TEXTS, "SHORT# AND# LOUD#"]
    write_ledger(
        add_conflicting_columns(create_documents_df(spark, enumerate(texts))), path
    )
    return spark.read.parquet(path)


def test_each_rule_has_a_unique_stable_bit(ledger):
    verdicts_df = with_verdict(ledger)
    rows = to_sorted_rows(
        verdicts_df.select("doc_id", "failure_bits", "failed_rules", "kept")
    )
    assert rows[:12] == [
        (n, 1 << n, [rule], False) for n, rule in enumerate(FAILING_TEXTS)
    ]
    assert rows[12:14] == [(12, 0, [], True), (13, 0, [], True)]
    assert rows[14][2] == ["too_short", "symbols", "shouting"]


def test_older_policy_applies_to_stored_bitmasks(ledger):
    rejected_df = with_verdict(ledger, LENGTH_AND_REPETITION).filter("not kept")
    assert to_sorted_rows(rejected_df.select("doc_id", "policy_version")) == [
        (0, 1),
        (1, 1),
        (14, 1),
    ]


@pytest.mark.parametrize("policy", [LENGTH_AND_REPETITION, CLEAN_PROSE, Policy(0, ())])
def test_ablations_match_toggling_each_rule(ledger, policy):
    rows = with_verdict(ledger).collect()
    expected = []
    for rule in sorted(RULES):
        active_rules = set(policy.rules) ^ {rule}
        word_counts = [
            row.n_words for row in rows if active_rules.isdisjoint(row.failed_rules)
        ]
        n_failed = sum(rule in row.failed_rules for row in rows)
        expected.append(
            (rule, rule in policy.rules, n_failed, len(word_counts), sum(word_counts))
        )
    assert to_sorted_rows(compute_rule_ablations(ledger, policy)) == expected


def test_texts_without_words_fail_only_the_too_short_rule(spark):
    ledger_df = write_ledger(create_documents_df(spark, edge_case_rows()[:3])).drop(
        "doc_id"
    )
    assert (
        to_sorted_rows(ledger_df)
        == [(*[0] * len(MEASUREMENTS), rule_mask("too_short"))] * 3
    )


def test_rule_mask_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_long"):
        rule_mask("too_short", "too_long")


def test_current_policy_keeps_high_quality_and_drops_low_quality(
    spark, large_sample_dir
):
    verdicts_df = quality_rule_verdicts(spark, large_sample_dir).filter(
        "not base_failed"
    )
    labelled_df = verdicts_df.join(
        read_corpus_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01
