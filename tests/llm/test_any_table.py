"""Tests common to all operators and pipeline stages: empty input, column name collisions and task serialization."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from shelfcast.concurrency import run_concurrently
from shelfcast.llm import queries
from shelfcast.llm.boilerplate import remove_boilerplate_lines
from shelfcast.llm.extraction import extract_main_text, main_texts
from shelfcast.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.paragraph_dedup import remove_repeated_units
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.spot_signatures import group_by_signatures, with_signatures
from shelfcast.llm.suffix_dedup import remove_repeated_passages
from shelfcast.llm.tokenizing import Encoder
from tests.llm.support import DOCUMENTS_SCHEMA, table

OPERATORS = {
    "passages": remove_repeated_passages,
    "extraction": lambda docs: extract_main_text(
        docs.withColumn("html", F.col("text")), url_col="source"
    ),
    "mix": partial(mix_sources, **queries.MIX_CONFIG),
    "quality": lambda docs: evaluate_quality(docs).drop("rejected_by"),
    "near_duplicates": find_near_duplicates,
    "boilerplate": remove_boilerplate_lines,
    "lines": remove_repeated_units,
    "signatures": with_signatures,
    "signature_groups": group_by_signatures,
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    **{
        f"stage_{name}": lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
        for name, stage in STAGES
    },
}
# Output and intermediate column names used by the operators, plus some names that require quoting.
COLLIDING_COLUMN_NAMES = """
    key KEY_ _key Record row plan place site boilerplate stretches id draw size target copies rate count first end
    digest root hub host cohort score lang_pred segments kept n_words signatures removed_spans n_removed_lines col
    component_id start length a.b `c`
""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_stays_empty_and_extra_columns_do_not_affect_results(
    spark, odd_docs, name
):
    def run_operator(docs):
        result_df = OPERATORS[name](docs)
        return result_df.columns, result_df.collect()

    docs = odd_docs.filter("NOT doc_id <=> 9")
    wide_df = docs.select(
        "*", *(F.lit("own").alias(column) for column in COLLIDING_COLUMN_NAMES)
    )
    inputs = docs, wide_df, table(spark, [], DOCUMENTS_SCHEMA)
    (columns, rows), (wide_columns, wide_rows), empty_result = run_concurrently(
        *(partial(run_operator, df) for df in inputs)
    )

    assert rows and empty_result == (columns, [])
    assert sorted(str([row[c] for c in columns]) for row in wide_rows) == sorted(
        str(list(row)) for row in rows
    )
    assert all(
        row[column] == "own"
        for row in wide_rows
        for column in wide_columns
        if column not in columns
    )
    if name.startswith("stage") and name != "stage_packing":
        assert wide_columns == wide_df.columns


def test_task_code_unpickles_without_shelfcast_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([main_texts, MinHash(), Encoder, LanguageModel.fit([])])
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=payload, cwd=tmp_path, check=True
    )
