"""Build verified connected components from candidate buckets without enumerating each bucket's pairs.

Each bucket selects one member as its *hub*, and all buckets with the same hub form a *neighbourhood*. A document
is shuffled once to each neighbourhood it belongs to, where it is compared exactly with the other members in
*tiles* of bounded size.

A neighbourhood too large for one tile is hash-partitioned into blocks twice, with different salts, which connects
a large cluster of near duplicates in linear time. Documents that only share a passage or a template are also pruned
in linear time, by counting the elements unique to each. This leaves a *core* whose members need no comparison with
each other, because they are already connected or cannot be similar. Members outside the core are compared with all
other members, block by block, so no edge is missed. Only this last step takes more than linear time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, with_component_roots
from shelfcast.llm.corpus import KEY, NULL_ID_RANK, join_results, expand_struct
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.sources.scratch import materialize

BLOCK_SIZE = 128
# When sizing blocks, a document has weight 1, plus 1 for each multiple of this many bytes.
_BYTES_PER_PARTITION = 64 << 10
# Counting a document's elements shuffles about as much data as replicating it to this many tiles.
_TILES_PER_COUNT = 4
_EPSILON = 1e-9


@dataclass(frozen=True, eq=False)
class JaccardComparator:
    """Compares documents as sets of ``elements``, which match if their Jaccard similarity is at least ``threshold``.

    ``n_bytes`` is the size of a document's content. ``link`` takes contents with a ``tile`` column and returns
    edges (key pairs) that connect the similar documents in each tile.
    """

    elements: Column
    threshold: float
    n_bytes: Column
    link: Callable[[DataFrame], DataFrame]


def find_verified_components(
    bucket_entries: DataFrame,
    contents: DataFrame,
    comparator: JaccardComparator,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``connected_components`` of similar documents, using shared buckets to find candidates.

    ``bucket_entries`` has ``bucket`` and ``key`` columns. ``contents`` has the data to compare, one row per ``key``.
    """
    weight = 1 + F.floor(comparator.n_bytes / _BYTES_PER_PARTITION)
    members = _build_neighbourhoods(
        bucket_entries, contents.withColumn("places", weight)
    )
    block_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("places") / block_size).alias("n_blocks")
    )
    oversized_hubs = Lookup.store(block_counts.filter("n_blocks > 1"), "hub")
    members = join_lookups(members, oversized_hubs)

    def find_edges(df: DataFrame, tiles: Column) -> DataFrame:
        return comparator.link(
            df.select(F.explode(tiles).alias("tile"), *contents.columns)
        )

    salted_tiles = F.array(
        *(
            F.xxhash64("hub", F.lit(salt), _assign_block("n_blocks", salt))
            for salt in (1, 2)
        )
    )
    initial_tiles = F.when(F.isnull("n_blocks"), F.array("hub")).otherwise(salted_tiles)
    components = connected_components(find_edges(members, initial_tiles))
    if not oversized_hubs.n_entries:
        return components

    members = materialize(
        with_component_roots(members.filter(F.isnotnull("n_blocks")), KEY, components)
    )
    unresolved = _find_unresolved_members(
        members.withColumn("part", F.col("root")), comparator, block_size
    )
    # Key each member by its component root, so edges within a component become self-loops and are dropped.
    keyed_by_root = unresolved.withColumn("tiles", _remaining_tiles()).withColumn(
        KEY, F.col("root")
    )
    merged = connected_components(find_edges(keyed_by_root, F.col("tiles")))
    return (
        with_component_roots(components.toDF("node", "earlier"), "earlier", merged)
        .select("node", "root")
        .union(merged)
    )


def component_columns() -> list[Column]:
    """Derive ``component_id`` (the component's smallest id) and ``kept`` from a row's ``id``, ``key`` and ``root``."""
    is_root = F.col("root") == F.col(KEY)
    min_id = F.when(is_root, F.col("id")).otherwise(
        F.nullif("root.id", F.lit(NULL_ID_RANK))
    )
    return [min_id.alias("component_id"), is_root.alias("kept")]


def _build_neighbourhoods(bucket_entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Replicate each document's contents once per distinct ``hub`` of the buckets it shares with other documents."""
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min(F.xxhash64(KEY)).alias("hub"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    hubs = (
        bucket_entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy(KEY)
        .agg(F.collect_set("hub").alias("hubs"))
    )
    candidates = join_results(contents, F.col(KEY), hubs, "inner")
    return materialize(candidates.withColumn("hub", F.explode("hubs")).drop("hubs"))


def _find_unresolved_members(
    members: DataFrame, comparator: JaccardComparator, block_size: int
) -> DataFrame:
    """Return members that may still have undiscovered edges, joined with their neighbourhood's ``_plan_block_layout``."""
    layout = _plan_block_layout(members, block_size)
    needs_pruning = F.col("n_outer") > _TILES_PER_COUNT
    if not layout.table.filter(needs_pruning).isEmpty():
        with_layout = join_lookups(members, layout)
        member_key = F.xxhash64("hub", KEY)
        dissimilar = materialize(
            _find_dissimilar_members(
                with_layout.filter(needs_pruning), member_key, comparator
            )
        )
        candidates = join_results(with_layout, member_key, dissimilar).filter(
            "is_alone IS NOT TRUE"
        )
        # Group the mutually dissimilar members outside the core into a single null part.
        part = F.when(
            F.isnull("is_alone") | (F.col("part") == F.col("core")), F.col("part")
        )
        members = candidates.withColumn("part", part).select(members.columns)
        layout = _plan_block_layout(members, block_size)
    return join_lookups(members, layout).filter("n_outer > 0")


def _plan_block_layout(members: DataFrame, block_size: int) -> Lookup:
    """For each ``hub``, select the largest ``part`` as the ``core`` and count the blocks inside and outside it."""
    part_sizes = members.groupBy("hub", "part").agg(F.sum("places").alias("places"))
    layout = part_sizes.groupBy("hub").agg(
        F.max(F.struct("places", "part"))["part"].alias("core"),
        F.ceil(F.max("places") / block_size).alias("n_inner"),
        F.ceil((F.sum("places") - F.max("places")) / block_size).alias("n_outer"),
    )
    return Lookup.store(layout, "hub")


def _find_dissimilar_members(
    members: DataFrame, member_key: Column, comparator: JaccardComparator
) -> DataFrame:
    """Return the ``key`` of members that are pairwise dissimilar within their neighbourhood.

    ``is_alone`` flags those that cannot be similar to any other member. If a set has ``n`` elements, of which
    ``n_unique`` occur in no other set, its similarity to any other set is at most ``(n - n_unique) / n``. The
    similarity of two sets is at most the greater of their ``(n - n_unique) / (n + n_unique)``.
    """
    sets = expand_struct(members, F.struct(comparator.elements.alias("elements")))
    with_sizes = sets.select(
        "hub", member_key.alias(KEY), F.array_size("elements").alias("n"), "elements"
    )
    by_element = with_sizes.withColumn("element", F.explode("elements")).groupBy(
        F.xxhash64("hub", "element")
    )
    unique_elements = by_element.agg(
        F.min(KEY).alias(KEY), F.min("n").alias("n"), F.count("*").alias("times")
    ).filter("times = 1")
    unique_counts = unique_elements.groupBy(KEY, "n").agg(F.count("*").alias("own"))
    n = F.col("n")
    n_unique = F.col("own")
    threshold = comparator.threshold - _EPSILON
    return unique_counts.filter((n - n_unique) / (n + n_unique) < threshold).select(
        KEY, ((n - n_unique) / n < threshold).alias("is_alone")
    )


def _remaining_tiles() -> Column:
    """Return a member's tile IDs, pairing each non-core block with every block and skipping pairs of core blocks."""
    in_core = F.col("part").eqNullSafe(F.col("core"))
    block = F.when(in_core, F.col("n_outer") + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    n_paired_blocks = F.col("n_outer") + F.when(in_core, 0).otherwise(F.col("n_inner"))
    paired_blocks = F.sequence(F.lit(0).cast("bigint"), n_paired_blocks - 1)
    return F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "hub", F.least(block, other), F.greatest(block, other)
        ),
    )


def _assign_block(n_blocks_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(KEY, "hub", F.lit(salt)), F.col(n_blocks_col))
