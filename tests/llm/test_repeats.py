"""Test passage deduplication, text unit deduplication and boilerplate removal against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.boilerplate import remove_boilerplate_lines
from shelfcast.llm.corpus import read_documents
from shelfcast.llm.expressions import extract_host
from shelfcast.llm.paragraph_dedup import remove_repeated_units
from shelfcast.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import WORD_PATTERN, make_random_text, run_sql, table
from tests.support import assert_same_rows, get_executed_plan


def reference_remove_repeats(rows, min_words):
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(rows):
        matches = list(WORD_PATTERN.finditer(text))
        starts, removed_offsets = [
            *(word.start() for word in matches),
            len(text),
        ], set()
        for i in range(len(matches) - min_words + 1):
            ngram = tuple(word[0] for word in matches[i : i + min_words])
            if ngram in seen:
                removed_offsets.update(range(starts[i], starts[i + min_words]))
            seen.add(ngram)
        deduped_texts[doc_id] = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
    return deduped_texts


def check_spans_and_get_texts(result_df, rows):
    """Assert that deleting ``removed_spans`` from each input gives its output, and return the output texts by id."""
    originals, deduped_texts = dict(rows), {}
    for row in result_df.collect():
        text = originals[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (text, len(originals[row.doc_id]) - len(text)) == (
            row.text,
            row.n_removed_chars,
        )
        deduped_texts[row.doc_id] = text
    return deduped_texts


@pytest.mark.parametrize(
    ("min_words", "seed_words", "bucket_size"), [(12, 3, 10_000), (12, 2, 5), (9, 9, 3)]
)
def test_suffix_array_finds_every_repeated_ngram(
    spark, min_words, seed_words, bucket_size
):
    # A two-word vocabulary produces many partial matches, ties between seeds and overlapping repeats.
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 70, ["é", "é\n", "a-longer-word"]))
        for doc_id in range(90)
    ]
    result_df = remove_repeated_passages(
        table(spark, rows),
        min_words=min_words,
        seed_words=seed_words,
        bucket_size=bucket_size,
    )
    assert check_spans_and_get_texts(result_df, rows) == reference_remove_repeats(
        rows, min_words
    )


def test_removes_repeated_passages_from_sample(spark, sample_dir, as_if_large):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    actual = check_spans_and_get_texts(
        queries.without_repeated_passages(spark, sample_dir), rows
    )
    assert actual == reference_remove_repeats(rows, 50) != dict(rows)


def test_removes_repeated_passages_of_at_least_fifty_words_in_any_context(spark):
    passages = {length: make_random_text(length, length) for length in (49, 50)}
    rows = [(i, f"left{i} {passages[49 + i % 2]} right{i}") for i in range(1400)]
    expected = {i: f"left{i} right{i}" if i % 2 and i > 1 else text for i, text in rows}
    assert (
        check_spans_and_get_texts(remove_repeated_passages(table(spark, rows)), rows)
        == expected
    )


def test_keeps_only_first_occurrence_of_each_line(spark, as_if_large):
    rng = random.Random(0)
    lines = [make_random_text(seed, 4) for seed in range(150)]
    rows = [
        (i, "\n".join(rng.choices([*lines, *[lines[0].upper()] * 70], k=5)))
        for i in range(60)
    ]
    seen = set()
    expected = dict.fromkeys(range(60), "")
    for doc_id, text in rows:
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line.strip().casefold() in seen else line
            seen.add(line.strip().casefold())
    assert (
        check_spans_and_get_texts(
            remove_repeated_units(table(spark, rows), unit="line", min_words=0), rows
        )
        == expected
    )


def test_removes_isolated_and_consecutive_short_duplicate_lines(spark):
    rows = [
        (1, "a b c\nd e f\n"),
        (2, "a b c\nown"),
        (3, "😀 own\nA,  b C!\n\nｄ e f\r\nend"),
    ]
    actual = check_spans_and_get_texts(
        remove_repeated_units(table(spark, rows), min_words=5), rows
    )
    assert actual == {**dict(rows), 2: "own", 3: "😀 own\nend"}


@pytest.mark.parametrize(
    ("unit", "gap"), [("clause", "\n"), ("line", "\n"), ("paragraph", "\n\n")]
)
def test_removes_fully_duplicated_lines_and_paragraphs_regardless_of_length(
    spark, unit, gap
):
    rows = [
        (1, "read on"),
        (2, "read on"),
        (3, gap.join(["left", "Read on!", "right", "left"])),
    ]
    actual = check_spans_and_get_texts(
        remove_repeated_units(table(spark, rows), unit=unit), rows
    )
    assert actual == {1: "read on", 2: "", 3: f"left{gap}right{gap}"}


def test_keeps_short_clause_in_unseen_line_and_deduplicates_lines_ignoring_punctuation(
    spark,
):
    clause_a = make_random_text(1, 5)
    clause_b = make_random_text(2, 5)
    rows = [
        (1, f"{clause_a}, {clause_b}"),
        (2, f"{clause_a}, own"),
        (3, f"{clause_a} {clause_b}\nend"),
        (4, clause_b),
        (5, clause_b),
    ]
    assert check_spans_and_get_texts(
        remove_repeated_units(table(spark, rows)), rows
    ) == {**dict(rows), 3: "end", 5: ""}


def test_compares_punctuation_only_lines_verbatim_and_keeps_blank_lines(spark):
    rows = [(1, "\none\n---\n"), (2, "\ntwo\n***\n"), (3, "\nsix\n---\n")]
    actual = {
        row.doc_id: row.removed_spans
        for row in remove_repeated_units(table(spark, rows)).collect()
    }
    assert actual == {1: [], 2: [], 3: [(5, 9)]}


@pytest.mark.parametrize("mark", [", ", '." ', "。"])
def test_clause_dedup_removes_repeated_passage_within_a_line(spark, mark):
    first, *middle, last = (make_random_text(seed, 10) for seed in range(6))
    rows = [
        (i, f"left{i} {mark.join([first, *middle, last])} right{i}") for i in range(3)
    ]
    expected = {
        i: f"left{i} {first}{mark}{last} right{i}" if i else text for i, text in rows
    }
    assert (
        check_spans_and_get_texts(remove_repeated_units(table(spark, rows)), rows)
        == expected
    )


def test_paragraph_dedup_ignores_line_breaks(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "d\ne\n \na\nb c")]
    result_df = remove_repeated_units(table(spark, rows), unit="paragraph", min_words=0)
    assert check_spans_and_get_texts(result_df, rows) == {
        1: "a b\nc\n\nd",
        2: "d\ne\n \n",
    }


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_units])
def test_removes_only_later_duplicates_from_edge_case_rows(odd_docs, remove):
    result = remove(odd_docs.withColumn("original", F.col("text"))).collect()
    changed_texts = {row.doc_id: row.text for row in result if row.text != row.original}
    assert len(result) == odd_docs.count() and changed_texts == {
        7: "",
        8: make_random_text(2, 30) + "\n",
        None: "",
    }


def test_boilerplate_removal_matches_reference_sql(spark, sample_dir):
    cleaned_df = queries.without_boilerplate(spark, sample_dir)
    assert_same_rows(cleaned_df, run_sql(queries_sql.WITHOUT_BOILERPLATE, sample_dir))
    assert cleaned_df.filter(
        "n_removed_lines > 0"
    ).count() and "Exchange hashpartitioning" not in get_executed_plan(cleaned_df)


def test_boilerplate_is_detected_per_host(spark, as_if_large):
    small_site = [
        (f"https://user@Small.example:80/{i}", f"menu\n\nown{i}\n  menu\r")
        for i in range(3)
    ]
    large_site = [
        (f"http://large.example/{i}?x", "menu" if i < 5 else f"own{i}\nown{i}")
        for i in range(10)
    ]
    pages_df = table(
        spark, small_site + large_site + [(None, "menu")] * 2, "url string, text string"
    )
    cleaned_rows = remove_boilerplate_lines(
        pages_df, site=extract_host(F.col("url")), max_ratio=0.5, min_pages=2
    ).collect()
    expected = [(url, f"\nown{i}", 2) for i, (url, _) in enumerate(small_site)] + [
        (*page, 0) for page in large_site
    ]
    assert sorted(map(tuple, cleaned_rows), key=str) == sorted(
        [*expected, (None, "", 1), (None, "", 1)], key=str
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_heavily_duplicated_document_is_boilerplate_only_with_count_copies(
    spark, count_copies
):
    texts = [
        *["menu\nstory\nits end"] * 30,
        *(f"menu\nown{i}" for i in range(10)),
        *["", None] * 3,
    ]
    cleaned_df = remove_boilerplate_lines(
        table(spark, enumerate(texts)), site=F.lit("one"), count_copies=count_copies
    )
    expected = [
        *["" if count_copies else "story\nits end"] * 30,
        *(f"own{i}" for i in range(10)),
        *["", None] * 3,
    ]
    assert [row.text for row in sorted(cleaned_df.collect())] == expected


def test_removes_only_line_shared_by_three_pages_of_a_site_from_edge_case_rows(
    odd_docs,
):
    result = remove_boilerplate_lines(
        odd_docs.withColumn("original", F.col("text"))
    ).collect()
    assert {row.doc_id: row.text for row in result if row.text != row.original} == {
        6: "",
        7: "",
        8: make_random_text(2, 30),
    }
