"""Pipeline from raw documents to packed training sequences, in five stages, each materialized before the next runs.

Every stage takes the Spark session, the previous stage's output, and the input table directory. All stages
except the last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.boilerplate import remove_boilerplate_lines
from shelfcast.llm.corpus import read_documents
from shelfcast.llm.expressions import WORD
from shelfcast.llm.language import UNDETERMINED, identify_languages
from shelfcast.llm.mixing import resample
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.queries import (
    MIX_CONFIG,
    fit_language_model_on_train_split,
    build_packing_manifest,
)
from shelfcast.sources.store import Store

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one known language, and fill null ``lang`` with the prediction.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"),
        fit_language_model_on_train_split(docs),
    )
    identified_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    )
    return identified_df.select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop documents left with no words, and recompute ``n_chars``.

    Duplicates count as one page, so a heavily duplicated document stays intact for the next stage to deduplicate.
    """
    pages_df = docs.select(
        F.struct("*").dropFields("text").alias("row"), "source", "text"
    )
    cleaned_df = remove_boilerplate_lines(pages_df, count_copies=False)
    non_empty_df = cleaned_df.filter(F.col("text").rlike(WORD)).select("row.*", "text")
    return non_empty_df.withColumn("n_chars", F.length("text").cast("bigint")).to(
        docs.schema.toNullable()
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that each source, including null, gets its target share of words."""
    return resample(docs, **MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment. A document sampled twice during mixing is packed twice."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet under the stage name, in ``output_dir`` (default: the checkpoint
    directory), and read back. A stage's intermediate tables are released as soon as it finishes.
    """
    docs = read_documents(spark, sf_dir)
    store = Store.at(spark, output_dir)
    for name, stage in STAGES:
        docs = (store / name).build(partial(stage, spark, docs, sf_dir))
    return docs
