"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), using only built-in functions.

Articles and forms of "to be" are frequent in prose and rare in menus and banners. A *spot signature* is one of
these anchors plus the content words that follow it, so a text's signature set captures its main content and ignores
boilerplate. Sets of very different sizes cannot be similar, so those comparisons can be pruned.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import with_component_roots
from shelfcast.llm.corpus import KEY, document_key, expand_struct
from shelfcast.llm.expressions import let, null_to_empty
from shelfcast.llm.neighbourhoods import (
    BLOCK_SIZE,
    JaccardComparator,
    component_columns,
    find_verified_components,
)
from shelfcast.sources.scratch import materialize

# Articles and the most common forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be
    der die das den dem des ein eine einer ist sind war
    le la les un une du est sont
    el los las una del es son
    """.split())
# Conjunctions, prepositions and pronouns in the same languages. Chains skip both these and the anchors.
STOP_WORDS = frozenset("""
    and or but not of to in on at by for from with as it this that
    und oder nicht von zu im auf mit für als sich
    et ou pas de à au en dans sur par pour avec que qui
    y o no al con por para se su lo
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Signature settings: ``chain_length`` content words after each anchor, taking every ``distance``-th word.

    After ``max_gap`` terms without an anchor or stop word, as in a table or an unsupported language, every term acts
    as an anchor. Such text then still distinguishes documents, while a short menu does not.
    Similarity below ``min_likeness`` is reported as 0. A higher threshold prunes more comparisons.
    """

    chain_length: int = 2
    distance: int = 1
    max_gap: int = 16
    min_likeness: float = 0.02
    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS

    def __post_init__(self):
        if not 0 < self.min_likeness < 1 or min(self.chain_length, self.distance) < 1:
            raise ValueError(
                "min_likeness must lie between 0 and 1, and chain_length and distance be positive"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct spot signatures.

        Terms are lowercased runs of letters and digits. Chains are truncated at the end of the text. In a short
        text with no anchors, every term acts as one. A text with no terms, such as an empty or null one, is hashed
        whole as a single signature, so the result is never empty.
        """
        terms = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )

        def build_signatures(terms: Column) -> Column:
            positions = F.array_compact(
                F.transform(
                    terms, lambda term, pos: F.when(term.isin(self._common), pos)
                )
            )
            anchored = let(
                positions,
                lambda idxs: F.concat(
                    self._spots(terms, idxs), self._gap_fillers(terms, idxs)
                ),
            )
            fallback = F.transform(
                terms, lambda term, pos: self._chain(term, terms, pos + 1)
            )
            return _first_non_empty(
                anchored, fallback, F.array(F.xxhash64(null_to_empty(text)))
            )

        return F.sort_array(F.array_distinct(let(terms, build_signatures)))

    def length_partition(self, signatures: Column) -> Column:
        """Partition sets by size, so that pairs reaching ``min_likeness`` fall in the same or adjacent partitions."""
        return F.floor(
            F.log(F.array_size(signatures)) / (1e-9 - math.log(self.min_likeness))
        ).cast("int")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity of two ``signatures`` columns, or 0 if it is below ``min_likeness``.

        The sets are intersected only if their length partitions, and then their exact sizes, can meet the threshold.
        """
        sizes = F.array_size(left), F.array_size(right)
        is_adjacent = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        is_candidate = is_adjacent & (
            F.least(*sizes) / F.greatest(*sizes) >= self.min_likeness
        )

        def jaccard(intersection_size: Column) -> Column:
            similarity = intersection_size / (sizes[0] + sizes[1] - intersection_size)
            return F.when(similarity >= self.min_likeness, similarity).otherwise(0.0)

        return F.when(
            is_candidate, let(F.array_size(F.array_intersect(left, right)), jaccard)
        ).otherwise(0.0)

    @property
    def _common(self) -> list[str]:
        return sorted(self.anchors | self.stop_words)

    def _spots(self, terms: Column, positions: Column) -> Column:
        """Build a signature for each anchor, given the ``positions`` of all common words (anchors and stop words).

        The n-th common word, at position p, has p - n content words before it, which gives its chain's start index.
        """
        anchors = sorted(self.anchors)

        def build_chains(content_words: Column) -> Column:
            def build_signature(pos: Column, n: Column) -> Column:
                return F.when(
                    terms[pos].isin(anchors),
                    self._chain(terms[pos], content_words, pos - n),
                )

            return F.array_compact(F.transform(positions, build_signature))

        return let(F.filter(terms, lambda term: ~term.isin(self._common)), build_chains)

    def _gap_fillers(self, terms: Column, positions: Column) -> Column:
        def fill_gap(prev_pos: Column, next_pos: Column) -> Column:
            start = prev_pos + self.max_gap + 1
            chains = F.transform(
                F.sequence(start, next_pos - 1),
                lambda pos: self._chain(terms[pos], terms, pos + 1),
            )
            return F.when(start < next_pos, chains)

        gap_bounds = F.array_prepend(positions, -1), F.array_append(
            positions, F.array_size(terms)
        )
        return F.flatten(F.array_compact(F.zip_with(*gap_bounds, fill_gap)))

    def _chain(self, anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        return F.xxhash64(
            anchor, *(F.get(content_words, start + offset) for offset in offsets)
        )


def with_signatures(
    docs: DataFrame,
    method: SpotSigs = SpotSigs(),
    *,
    text_col: str = "text",
    output_col: str = "signatures",
) -> DataFrame:
    """Add the ``signatures`` of each full text as ``output_col``, overwriting any input column of that name.

    Signatures depend only on the text, so identical texts and duplicate rows get identical sets regardless of id.
    A null text is treated as empty. Empty input produces empty output.
    """
    return expand_struct(
        docs, F.struct(method.signatures(F.col(text_col)).alias(output_col))
    )


def group_by_signatures(
    docs: DataFrame,
    method: SpotSigs = SpotSigs(min_likeness=0.8),
    *,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose similarity reaches ``min_likeness``; return each row's id, ``component_id`` and ``kept``.

    The search is exact. Sets are compared only if they are in the same or adjacent length partitions and share one of
    their rarest signatures. Null and empty texts form one cluster. Null and duplicate ids, duplicate rows and empty
    input are handled as in ``find_near_duplicates``.
    """
    keyed = docs.select(
        F.col(id_col).cast("bigint"), document_key(id_col, text_col), text_col
    ).toDF("id", KEY, "text")
    digest = F.unhex(F.md5(fingerprint(F.col("signatures"))))
    hashed = materialize(
        with_signatures(keyed, method).drop("text").withColumn("digest", digest)
    )
    sets = materialize(
        hashed.groupBy("digest").agg(
            F.min(KEY).alias(KEY), F.first("signatures").alias("signatures")
        )
    )

    def build_member_edges(member: Column, pos: Column) -> Column:
        preceding = F.slice("members", 1, pos)
        matches = F.filter(
            preceding,
            lambda other: method.likeness(member["signatures"], other["signatures"])
            > 0,
        )
        return F.transform(
            matches,
            lambda other: F.struct(member[KEY].alias("one"), other[KEY].alias("other")),
        )

    def build_edges(tiled: DataFrame) -> DataFrame:
        tiles = tiled.groupBy("tile").agg(
            F.collect_list(F.struct(KEY, "signatures")).alias("members")
        )
        return tiles.select(
            F.inline(F.flatten(F.transform("members", build_member_edges)))
        )

    comparator = JaccardComparator(
        F.col("signatures"),
        method.min_likeness,
        8 * F.array_size("signatures"),
        build_edges,
    )
    components = find_verified_components(
        _build_prefix_index(sets, method), sets.drop("digest"), comparator, block_size
    )
    clustered = hashed.join(
        with_component_roots(sets, KEY, components).select("digest", "root"), "digest"
    )
    return clustered.select(F.col("id").alias(id_col), *component_columns())


def fingerprint(signatures: Column) -> Column:
    """Serialise a signature set as a string of 16 hex digits per signature, for storage outside Spark."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def _build_prefix_index(sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Assign each ``key`` to a ``bucket`` for each of its rarest signatures, in its length partition and the next.

    Prefix filtering: a set of size n shares at least ``n * min_likeness`` signatures with any similar set. The rarest
    shared signature therefore cannot be among its ``n * min_likeness - 1`` most frequent, so those are not indexed.
    """
    size_cols = F.array_size("signatures").alias("n"), method.length_partition(
        F.col("signatures")
    ).alias("partition")
    postings = sets.select(KEY, *size_cols, "signatures").withColumn(
        "signature", F.explode("signatures")
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter("count > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    prefix_len = F.greatest(
        F.count("*") - F.ceil(F.col("n") * method.min_likeness - 1e-9) + 1, F.lit(0)
    ).cast("int")
    prefix = F.slice(by_frequency, 1, prefix_len).alias("rarest")
    prefixes = (
        postings.join(shared_signatures, "signature")
        .groupBy(KEY, "n", "partition")
        .agg(prefix)
    )
    buckets = F.array(
        *(F.xxhash64("signature", F.col("partition") + offset) for offset in (0, 1))
    )
    return prefixes.withColumn("signature", F.explode("rarest")).select(
        KEY, F.explode(buckets).alias("bucket")
    )


def _first_non_empty(*arrays: Column) -> Column:
    return F.coalesce(
        *(
            let(array, lambda values: F.when(F.array_size(values) > 0, values))
            for array in arrays
        )
    )
