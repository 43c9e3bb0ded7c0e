"""Heuristic quality rules for documents, run as a short-circuit cascade of built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.cascade import Rule, first_rejecting_rule, order_rules, profile_rules
from shelfcast.llm.corpus import expand_struct
from shelfcast.llm.expressions import (
    WORD,
    count_matches,
    let,
    null_to_empty,
    total,
    split_words,
)

REPEAT_WINDOW = 8
SYMBOL = "[#*$%&|<>]"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    *,
    sample_rows: int = 2000,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics from ``with_quality_metrics`` and the rule results as ``kept`` and ``rejected_by``.

    The rules (default: ``standard_rules``) may reference the metrics and any input column. Their cost and
    selectivity are profiled on about ``sample_rows`` rows. They then run on all rows, ordered by rejection rate
    per unit cost, stopping at the first rejection. The order never affects ``kept``, but it depends on timings,
    so ``rejected_by`` may vary between runs for a row that fails several rules.

    Each row is evaluated independently on its full text, so ids, ties and duplicate rows have no effect. A null
    text is treated as empty, which the standard rules reject as too short. Result columns overwrite input columns
    of the same name. Empty input produces empty output.
    """
    rules = standard_rules(text_col) if rules is None else rules
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    cascade = first_rejecting_rule(
        order_rules(profile_rules(with_quality_metrics(sample, text_col), rules))
    )
    evaluated = expand_struct(
        with_quality_metrics(docs, text_col), F.struct(cascade.alias("rejected_by"))
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five count columns to ``docs``, all 0 for a null text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: characters matching ``SYMBOL``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    text = null_to_empty(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(text, SYMBOL),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return expand_struct(docs, let(split_words(text), build_metrics))


def base_rules() -> list[Rule]:
    """Return the minimum rules for usable text: at least 20 words, with at most 30% of them in repeated n-grams."""
    n_words = F.col("n_words")
    return [
        Rule("too_short", n_words < 20),
        Rule("repetitive", 100 * F.col("n_repeat_words") > 30 * n_words),
    ]


def standard_rules(text_col: str = "text") -> list[Rule]:
    """Return the base rules plus quality filters based on Rae et al. (2021), valid for any space-delimited language."""
    text = null_to_empty(F.col(text_col))
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_lines = count_matches(text, r"\S[^\n]*+")
    padded = F.concat(F.lit("\n"), text, F.lit("\n"))

    def word_fraction(pattern: str) -> Column:
        """Return the fraction of words that match ``pattern``.

        In Java, ``\\s`` is exactly the whitespace that separates words. Matching it is faster than a lookbehind.
        """
        return F.try_divide(count_matches(padded, rf"\s{pattern}(?=\s)"), n_words)

    def line_fraction(count: Column) -> Column:
        return let(count, lambda n: F.when(n > 0, n / n_lines))

    n_truncated = F.when(
        text.contains("...") | text.contains("…"),
        count_matches(padded, r"(?:\.\.\.|…)[ \t\r]*+\n"),
    )
    return [
        *base_rules(),
        Rule("odd_word_length", ~F.try_divide(word_chars, n_words).between(3, 12)),
        Rule("many_symbols", F.col("n_symbols") > 0.1 * n_words),
        Rule("duplicate_lines", line_fraction(F.col("n_dup_lines")) > 0.5),
        Rule("few_letters", word_fraction(r"[^\p{L}\s]++") > 0.3),
        Rule("shouting", word_fraction(r"\p{Lu}{2}[^\p{Ll}\s]*+") > 0.5),
        Rule("stuttering", word_fraction(r"(\S++)(?=\s++\1\s)") > 0.3),
        Rule(
            "mostly_bullets",
            line_fraction(count_matches(padded, r"\n[ \t]*+[-*•◦▪] ")) > 0.9,
        ),
        Rule("cut_off_lines", line_fraction(n_truncated) > 0.3),
        Rule("placeholder", text.rlike("(?i)lorem ipsum")),
    ]


def _count_duplicates(values: Column) -> Column:
    return F.array_size(values) - F.array_size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.array_size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, pos: F.xxhash64(F.slice(words, pos + 1, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. Each contributes the distance to the next duplicate window in the
    text, capped at the window length, so overlaps are counted once.
    """

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered(positions: Column) -> Column:
        covered = F.transform(
            positions,
            lambda pos, i: F.least(F.get(positions, i + 1) - pos, F.lit(REPEAT_WINDOW)),
        )
        return total(covered)

    indexed = F.transform(
        windows, lambda window, pos: F.struct(window.alias("hash"), pos.alias("place"))
    )
    return F.when(
        _count_duplicates(windows) > 0,
        let(let(F.sort_array(indexed), find_duplicate_positions), count_covered),
    ).otherwise(0)
