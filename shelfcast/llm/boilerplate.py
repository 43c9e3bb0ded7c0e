"""Removal of boilerplate lines that repeat across many pages of a site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import unique_column_name, expand_struct
from shelfcast.llm.expressions import binary_search_floor, let
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.sources.scratch import materialize

_WHITESPACE = " \t\n\v\f\r"


def remove_boilerplate_lines(
    docs: DataFrame,
    *,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_copies: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of a site's pages and on at least ``min_pages`` pages.

    ``site`` is a column or an expression such as ``extract_host(F.col("url"))``. Lines are split on line feeds and
    trimmed for comparison. A line counts at most once per page, and blank lines are kept. Boilerplate is dropped
    from every page of the site, including its first occurrence, so a heavily duplicated document loses all its
    lines. To prevent that, set ``count_copies=False`` so that pages with the same lines count once.

    Every row is returned with the cleaned text and ``n_removed_lines``, which overwrite input columns of the same
    names. Each row counts as a page, including duplicates and rows with null or empty text, which is left unchanged.
    Long texts are not truncated. Rows with a null site are grouped as one site. Lines whose frequency is exactly
    ``max_ratio`` are kept. Empty input produces empty output.
    """
    site = F.col(site) if isinstance(site, str) else site
    site_col = unique_column_name(docs, "site")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    digests = F.array_distinct(
        F.array_compact(F.transform(F.split(text_col, "\n"), _hash_line))
    )
    pages = docs.select(site.alias("site"), digests.alias("digests"))
    pages = pages if count_copies else materialize(pages.distinct())
    lookup = Lookup.store(
        find_boilerplate_lines(pages, max_ratio, min_pages).toDF(
            site_col, boilerplate_col
        ),
        {site_col: site},
    )

    def is_content(digest: Column) -> Column:
        return F.coalesce(
            F.get(boilerplate_col, binary_search_floor(F.col(boilerplate_col), digest))
            != digest,
            F.lit(True),
        )

    def clean_lines(lines: Column) -> Column:
        def build_result(content_lines: Column) -> Column:
            n_removed = F.coalesce(
                F.array_size(lines) - F.array_size(content_lines), F.lit(0)
            ).cast("bigint")
            return F.struct(
                F.array_join(content_lines, "\n").alias(text_col),
                n_removed.alias("n_removed_lines"),
            )

        return let(
            F.filter(lines, lambda line: let(_hash_line(line), is_content)),
            build_result,
        )

    return expand_struct(
        join_lookups(docs, lookup), let(F.split(text_col, "\n"), clean_lines)
    ).drop(boilerplate_col)


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted ``digests`` of the boilerplate lines for each ``site`` that has any.

    Regardless of page count, a site's array is shorter than its mean lines per page divided by ``max_ratio``.
    """
    page_counts = Lookup.store(
        pages.groupBy("site").agg(F.count("*").alias("n_pages")), "site"
    )
    # Use explode_outer: with a plain explode, Spark would recompute the digests just to filter out empty arrays.
    line_counts = (
        pages.select("site", F.explode_outer("digests").alias("digest"))
        .groupBy("site", "digest")
        .count()
    )
    candidates = join_lookups(
        materialize(line_counts.filter(F.col("count") >= min_pages)), page_counts
    )
    frequent_lines = candidates.filter(
        F.isnotnull("digest") & (F.col("count") / F.col("n_pages") > max_ratio)
    )
    return frequent_lines.groupBy("site").agg(
        F.sort_array(F.collect_list("digest")).alias("digests")
    )


def _hash_line(line: Column) -> Column:
    """Return a hash of the trimmed line, or null if it is blank."""
    return let(
        F.btrim(line, F.lit(_WHITESPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )
