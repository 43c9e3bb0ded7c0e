"""Main text extraction from web pages, using wrapper induction on the pages of each host."""

from collections.abc import Iterable, Iterator, Set
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.scalar import quoted
from shelfcast.llm.batches import align_batches_to_groups
from shelfcast.llm.corpus import limit_batches
from shelfcast.llm.dom import parse, remove_boilerplate_nodes
from shelfcast.llm.expressions import extract_host, null_to_empty
from shelfcast.llm.wrapper import (
    CONSTANT_SHARE,
    MIN_STORIES_AMID_CONTENT,
    TextObservation,
    Wrapper,
    collect_observations,
)
from shelfcast.operators.lookup import Lookup, join_lookups, filter_by_keys
from shelfcast.sources.scratch import materialize

# When sizing cohorts, a page has weight 1, plus 1 for each multiple of this many bytes.
_BYTES_PER_PARTITION = 128 << 10
_OBSERVATIONS_SCHEMA = "host bigint, cohort bigint, slot bigint, text bigint, story bigint, needs_many boolean"


def extract_main_text(
    pages: DataFrame,
    *,
    cohort_size: int = 48,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its article ``text`` and the text length, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Each host's pages are hash-partitioned into cohorts of up to about ``cohort_size``, and each cohort induces a
    wrapper from all its pages, so a very large host becomes many small tasks. Constant (template) texts are detected
    across the whole host, which costs hosts with several cohorts an extra parsing pass but no extra HTML shuffle.

    Null or empty HTML yields an empty text, and long pages are not truncated. Pages without a host are grouped
    together. Duplicate rows and pages count once during wrapper induction, and each receives the text. If several
    parts of a page score equally, the first is chosen as the article. The two output columns overwrite input columns
    of the same name, and all other columns except the HTML pass through. Empty input produces empty output.
    """
    limit_batches(pages.sparkSession)
    row = F.struct(*map(quoted, pages.drop(html_col, "text", "n_chars").columns))
    host_pages = pages.select(
        extract_host(F.col(url_col)),
        null_to_empty(F.col(html_col)),
        row,
        F.xxhash64(url_col, html_col),
    )
    host_pages = host_pages.toDF("host", "html", "row", "draw")

    total_weight = F.sum(1 + F.floor(F.octet_length("html") / _BYTES_PER_PARTITION))
    cohort_counts = host_pages.groupBy("host").agg(
        F.ceil(total_weight / cohort_size).alias("n_cohorts")
    )
    with_counts = join_lookups(
        host_pages, Lookup.store(cohort_counts.filter("n_cohorts > 1"), "host")
    )
    with_cohorts = with_counts.withColumn(
        "cohort", F.xxhash64("host", F.pmod("draw", "n_cohorts"))
    )

    is_split = F.isnotnull("n_cohorts")
    split_host_pages = with_cohorts.filter(is_split).select(
        F.xxhash64("host").alias("host"), "cohort", "html"
    )
    observations = materialize(
        split_host_pages.mapInArrow(_extract_observations, _OBSERVATIONS_SCHEMA)
    )
    # Shuffle each cohort's constants together with its pages, as an extra row with null HTML.
    constants = (
        _find_constant_observations(observations)
        .groupBy("cohort")
        .agg(F.collect_set("text").alias("constants"))
    )
    cohort_pages = with_cohorts.select(
        "cohort", is_split.alias("is_split"), "html", "row"
    )
    cohorts = cohort_pages.unionByName(constants, allowMissingColumns=True).repartition(
        "cohort"
    )

    schema = StructType([host_pages.schema["row"], StructField("text", StringType())])
    extracted = cohorts.sortWithinPartitions("cohort", "html").mapInArrow(
        _extract_articles, schema
    )
    return extracted.select(
        "row.*", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def main_texts(htmls: list[str], site_constants: Set[int] | None = None) -> list[str]:
    """Return the article text of each given page of one site. See ``Wrapper`` for ``site_constants``."""
    trees = {
        html: remove_boilerplate_nodes(parse(html)) for html in dict.fromkeys(htmls)
    }
    wrapper = Wrapper(list(trees.values()), site_constants)
    texts = {html: "\n\n".join(wrapper.content(tree)) for html, tree in trees.items()}
    return [texts[html] for html in htmls]


def _extract_observations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (
            remove_boilerplate_nodes(parse(html)) for html in batch["html"].to_pylist()
        )
        if observations := [
            (i, *observation)
            for i, page in enumerate(pages)
            for observation in collect_observations(page)
        ]:
            row_indices, *fields = map(pa.array, zip(*observations))
            key_columns = {
                name: batch[name].take(row_indices) for name in ("host", "cohort")
            }
            yield pa.record_batch(
                key_columns | dict(zip(TextObservation._fields, fields))
            )


def _find_constant_observations(observations: DataFrame) -> DataFrame:
    """Return the observations of texts that are constant across their host. Each story counts once across cohorts."""
    slot_key = ["host", "slot"]
    n_stories = F.count_distinct("story")
    n_seen = F.count("*")
    slot_stats = Lookup.learn(
        observations,
        slot_key,
        slot_stories=n_stories,
        slot_seen=n_seen,
        needs_many=F.bool_or("needs_many"),
    )
    text_stats = observations.groupBy(*slot_key, "text").agg(
        n_stories.alias("n_stories"), n_seen.alias("n_seen")
    )
    recurring = join_lookups(
        materialize(text_stats.filter("n_stories > 1")), slot_stats
    )
    frequent = recurring.filter(
        F.col("n_stories") >= CONSTANT_SHARE * F.col("slot_stories")
    )
    candidates = frequent.withColumn(
        "varies",
        F.sum("n_seen").over(Window.partitionBy(*slot_key)) < F.col("slot_seen"),
    )
    is_constant = (F.col("slot_stories") >= MIN_STORIES_AMID_CONTENT) | ~(
        F.col("varies") | F.col("needs_many")
    )
    return filter_by_keys(
        observations, candidates.filter(is_constant).select(*slot_key, "text")
    )


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "cohort", min_rows=32):
        pages, constant_rows, texts = (
            batch.filter(batch["html"].is_valid()),
            batch.filter(batch["html"].is_null()),
            [],
        )
        constants = dict(
            zip(
                constant_rows["cohort"].to_pylist(),
                constant_rows["constants"].to_pylist(),
            )
        )
        page_rows = zip(
            *(pages[name].to_pylist() for name in ("cohort", "is_split", "html"))
        )
        for (cohort, is_split), group in groupby(page_rows, itemgetter(0, 1)):
            texts += main_texts(
                [html for *_, html in group],
                set(constants.get(cohort, ())) if is_split else None,
            )
        yield pa.record_batch(
            {"row": pages["row"], "text": pa.array(texts, batch["html"].type)}
        )
