"""Queries that run each operator on its full table with production settings, given a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.boilerplate import remove_boilerplate_lines
from shelfcast.llm.cascade import first_rejecting_rule
from shelfcast.llm.corpus import read_documents, read_pages
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.mixing import mix_sources, cyclic_weights
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.paragraph_dedup import remove_repeated_units
from shelfcast.llm.quality import base_rules, evaluate_quality
from shelfcast.llm.suffix_dedup import remove_repeated_passages

MIX_CONFIG = {"weights": cyclic_weights(3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 words or more, keeping first occurrences and recording the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and long runs of clauses, keeping first occurrences and recording the removed spans."""
    return remove_repeated_units(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return remove_boilerplate_lines(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the size of the corpus."""
    mixed = mix_sources(read_documents(spark, data_dir), **MIX_CONFIG)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule and whether it passes all standard rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = first_rejecting_rule(base_rules()).isNotNull().alias("base_failed")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training for evaluation."""
    docs = read_documents(spark, data_dir)
    n_segments = F.array_size("segments").alias("n_segments")
    predictions = identify_languages(docs, fit_language_model_on_train_split(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", n_segments
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def fit_language_model_on_train_split(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the labels of the training split (75% of the documents)."""
    return train_language_model(docs.filter(~_is_held_out()))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's placement and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {TOKENIZER_FILE}, or name it in the variable TOKENIZER_DIR"
        )
    packing = pack_documents(
        docs, f"{tokenizer_dir}/{TOKENIZER_FILE}", end_id=END_OF_DOCUMENT_ID
    )
    checksummed = packing.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = checksummed.join(packing.placements, "piece_id")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    """Flag 25% of the documents as held out, based on a checksum of their id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
