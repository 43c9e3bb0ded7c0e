"""End-to-end tests for each pipeline stage, from documents with injected test cases to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.corpus import read_documents
from shelfcast.sources.tables import table_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    make_random_text,
    table,
)

BANNER = "the same banner on every page"
HEAVILY_DUPLICATED_IDS = range(1100, 1120)


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return each stage's input rows by stage name, with the final output under ``None``."""
    sample_df = read_documents(spark, sample_dir)
    english_words = (
        sample_df.filter("lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[|!%]'")
        .first()
        .text.split()
    )
    original = make_random_text(0, 400, english_words)
    texts = [original, original, f"{original} more", "1 2 3", BANNER]
    texts += [
        f"{BANNER}\n{make_random_text(seed, 80, english_words)}" for seed in (1, 2, 3)
    ]
    injected_rows = [
        (1000 + i, text, "en", f"src{i}" if i < 3 else "own", len(text))
        for i, text in enumerate(texts)
    ]
    injected_rows += [
        (doc_id, make_random_text(4, 90, english_words), "en", "mirror", 0)
        for doc_id in HEAVILY_DUPLICATED_IDS
    ]
    edge_case_rows = [
        (None if doc_id is None else 2000 + doc_id, *rest)
        for doc_id, *rest in make_edge_case_documents()
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    sample_df.union(
        table(spark, injected_rows + edge_case_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(table_path(data_dir, "documents"))

    rows_by_stage = {}

    def wrap_stage(name, stage):
        def record_and_run(session, docs, directory):
            assert docs.dtypes == sample_df.dtypes
            rows_by_stage[name] = docs.collect()
            return stage(session, docs, directory)

        return name, record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
        )
        rows_by_stage[None] = corpus_pipeline.run(spark, data_dir).collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_drops_texts_of_undetermined_language_and_fills_missing_labels(results):
    assert set(ids(results["language_id"]) - ids(results["line_dedup"])) == {
        1003,
        2000,
        2001,
        2002,
        2004,
        None,
    }
    assert all(row.lang for row in results["line_dedup"])


def test_removes_boilerplate_and_drops_boilerplate_only_documents(results):
    cleaned_rows = results["near_dedup"]
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text) for row in cleaned_rows
    )
    assert set(ids(cleaned_rows)) & set(range(1000, 1008)) == {
        1000,
        1001,
        1002,
        1005,
        1006,
        1007,
    }


def test_keeps_one_document_per_duplicate_cluster(results):
    id_counts = ids(results["mixing"])
    assert set(id_counts) & set(range(1000, 1008)) == {1000, 1005, 1006, 1007}
    assert (id_counts[2020], id_counts[2021]) == (1, 2) and len(
        {row.text for row in results["mixing"]}
    ) == id_counts.total()


def test_keeps_one_document_when_source_contains_only_duplicates(results):
    assert set(ids(results["mixing"])) & set(HEAVILY_DUPLICATED_IDS) == {
        HEAVILY_DUPLICATED_IDS[0]
    }


def test_mixing_upsamples_documents_to_at_most_two_copies(results):
    copy_counts = Counter(results["packing"])
    assert {copy_counts[row] for row in results["mixing"]} >= {1, 2} and set(
        copy_counts
    ) <= set(results["mixing"])
    assert max(copy_counts.values()) == 2


def test_every_sampled_copy_is_fully_packed(results):
    first_pieces = [piece for piece in results[None] if piece.start == 0]
    assert ids(first_pieces) == ids(results["packing"])
    assert sum(piece.length for piece in results[None]) == sum(
        piece.doc_tokens for piece in first_pieces
    )
