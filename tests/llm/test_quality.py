"""Test quality metrics against a reference implementation, and the rule cascade's ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.cascade import (
    Rule,
    RuleProfile,
    first_rejecting_rule,
    order_rules,
    profile_rules,
)
from shelfcast.llm.corpus import read_documents
from shelfcast.llm.quality import evaluate_quality, standard_rules, with_quality_metrics
from tests.llm.support import WORD_PATTERN, make_random_text, table
from tests.support import get_executed_plan


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, sample_dir, odd_docs):
    repetitive_df = table(
        spark,
        [(i, make_random_text(i, i, ["a", "a\n", "b#", "b#\n \n"])) for i in range(60)],
    )
    docs = (
        read_documents(spark, sample_dir)
        .union(odd_docs)
        .select("doc_id", "text")
        .union(repetitive_df)
    )
    for row in with_quality_metrics(docs).collect():
        assert row[2:] == reference_quality_metrics(row.text or "")


def test_quality_filter_matches_labels_without_shuffles_or_python_udfs(
    spark, larger_sample_dir
):
    result_df = queries.quality_verdicts(spark, larger_sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    rows = result_df.join(
        spark.read.parquet(f"{larger_sample_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert rows.base_failed.equals(
        (rows.n_words < 20) | (100 * rows.n_repeat_words > 30 * rows.n_words)
    )
    assert not rows.kept[rows.base_failed].any()
    assert (rows.kept == (rows.quality == 1))[~rows.base_failed].mean() > 0.99


def test_each_standard_rule_rejects_only_its_target_defect(spark):
    # Build one synthetic low-quality document per rule from the words of a clean text.
    words = make_random_text(0, 80).split()
    cases = {
        None: words,
        "too_short": words[:19],
        "repetitive": words[:40] * 2,
        "odd_word_length": [word * 2 for word in words],
        "many_symbols": [f"{word}#" for word in words],
        "duplicate_lines": [*words, "\nsame" * 7],
        "few_letters": [*words, *map(str, range(1000, 1040))],
        "shouting": [word.upper() for word in words],
        "stuttering": [f"{word} {word}" for word in words],
        "mostly_bullets": [
            f"- {' '.join(words[i : i + 8])}\n" for i in range(0, 80, 8)
        ],
        "cut_off_lines": [f"{word}...\n" for word in words],
        "placeholder": ["Lorem ipsum", *words],
    }
    docs = with_quality_metrics(
        table(
            spark, zip(cases, map(" ".join, cases.values())), "kind string, text string"
        )
    )
    failed_rules = F.array_compact(
        F.array(*(first_rejecting_rule([rule]) for rule in standard_rules()))
    )
    assert dict(docs.select("kind", failed_rules).collect()) == {
        kind: [kind] if kind else [] for kind in cases
    }


def test_rejects_edge_case_rows_below_min_word_count(odd_docs):
    rows = evaluate_quality(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(
        row.kept
        == (len(WORD_PATTERN.findall(row.text or "")) >= 20)
        == (row.rejected_by is None)
        for row in rows
    )


def test_profiling_ranks_cheaper_rule_first_at_equal_rejection_rate(spark):
    is_even = F.col("id") % 2 == 0
    digest = F.sha2(F.repeat(F.col("id").cast("string"), 200_000), 512)
    rules = [
        Rule("costly", (digest != "") == is_even),
        Rule("idle", F.lit(None) > 0),
        Rule("cheap", is_even),
    ]
    profiles = profile_rules(spark.range(0, 400, 1, 2), rules)
    assert [profile.rejection_rate for profile in profiles] == [0.5, 0, 0.5]
    assert [rule.name for rule in order_rules(profiles)] == ["cheap", "costly", "idle"]


def test_rules_are_ordered_by_rejection_per_cost():
    rule_stats = {"selective": (0.9, 100), "balanced": (0.5, 10), "cheap": (0.1, 5)}
    profiles = [
        RuleProfile(Rule(name, None), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "balanced",
        "cheap",
        "selective",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    raises_on_zero = F.when(F.col("id") == 0, F.raise_error("evaluated")).otherwise(
        F.col("id") == 2
    )
    cascade = first_rejecting_rule(
        [Rule("zero", F.col("id") == 0), Rule("two", raises_on_zero)]
    )
    assert [row[0] for row in spark.range(3).select(cascade).collect()] == [
        "zero",
        None,
        "two",
    ]
