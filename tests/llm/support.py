"""Synthetic test corpora and reference implementations shared by the operator tests."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations, product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import table_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ba", "ke", "li", "mó", "nu", "ßo", "ta", "we"], repeat=4)
]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_random_text(
    seed: int, n_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Materialize the rows as a table of at most three partitions."""
    return materialize(create_literal_df(spark, rows, schema).coalesce(3))


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and very long texts, and duplicate texts, rows and ids."""
    shared_text = "the " + make_random_text(1, 70)
    texts = [
        None,
        "",
        " \n\t\r\n",
        "one",
        "12 34 !!",
        "𝒜   漢字 😀",
        shared_text,
        shared_text,
        f"{make_random_text(2, 30)}\n{shared_text}",
    ]
    texts.append("\n".join(make_random_text(seed, 40) for seed in range(100, 3100)))
    rows = [
        (doc_id, text, "xx", "a", len(text or "")) for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (20, make_random_text(3, 60), "xx", "b", 1)
    unlabelled_row = (21, make_random_text(4, 60), None, None, None)
    duplicate_id_row = (21, make_random_text(5, 60), "xx", "b", 1)
    null_id_row = (None, shared_text, "xx", "b", 1)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        unlabelled_row,
        duplicate_id_row,
        null_id_row,
        (None,) * 5,
    ]


def brute_force_connected_components(
    sets: dict[int, set[Hashable]], threshold_percent: int
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, linking all pairs that meet the Jaccard threshold."""
    component_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(
            sets[left] & sets[right]
        ) >= threshold_percent * len(sets[left] | sets[right]):
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: low if root == high else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the documents table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
