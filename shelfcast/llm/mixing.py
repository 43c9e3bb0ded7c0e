"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis 2012).

Each document is assigned a sampling *rate*, its expected number of copies. The rates minimise relative entropy
to a rate of 1, subject to each source's target word count and a cap on copies. By duality they are
``min(cap, exp(tilt * size))`` with one tilt per source, and the tilts minimise a convex function whose gradient
and Hessian are sums over documents. Spark computes those sums for each Newton step. As a result, both
upsampling and downsampling affect a source's long documents the most.

Documents are processed with built-in functions only, and no text is shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import document_key, unique_column_name, expand_struct
from shelfcast.llm.expressions import WORD, nested_literal, count_matches
from shelfcast.operators.ordering import with_running_totals
from shelfcast.sources.scratch import materialize

Source = str | None
# A mapping from source to weight, or a function that builds one from the sources in code point order, null last.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Per-source parameters are collected to the driver and broadcast, so the source column's cardinality is capped.
MAX_SOURCES = 100_000
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-4


def cyclic_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sorted sources."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute the number of copies of each row in a mix of ``budget`` times the corpus word count.

    Adds ``size`` (the word count of the full text), the source's ``source_size`` and ``target`` (see
    ``allocate_by_weight``), ``rate``, ``copies`` and ``taken`` (``copies * size``), overwriting input columns of the
    same name. ``copies`` is the rate rounded up or down so that each source is within about half a document of its target.

    Null and empty texts have size 0 and get no copies. Null is treated as a regular source, and sources without a
    weight are not sampled. Random values are derived from ``seed``, id and text, so results are deterministic and ids
    may be null or duplicated. Duplicate rows are all counted and rounded the same way. Empty input produces empty output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be 1 or more"
        )
    source = F.col(source_col).cast("string")
    random_value = (
        F.shiftrightunsigned(
            F.xxhash64(document_key(id_col, text_col), F.lit(seed)), 12
        )
        + 0.5
    ) / 2.0**52
    with_sizes = expand_struct(
        docs, F.struct(count_matches(F.col(text_col), WORD).alias("size"))
    )
    doc_stats = materialize(
        with_sizes.select(source.alias("source"), "size", random_value.alias("draw"))
    )
    histogram = materialize(doc_stats.groupBy("source", "size").count())

    sizes = _source_sizes(histogram)
    weights = (
        weights(sorted(sizes, key=lambda name: (name is None, name)))
        if callable(weights)
        else weights
    )
    targets = allocate_by_weight(
        budget * sum(sizes.values()),
        weights,
        {name: max_copies * n for name, n in sizes.items()},
    )
    tilts = solve_tilts(histogram, sizes, targets, max_copies)
    cutoffs = _compute_priority_cutoffs(
        _with_source_params(
            doc_stats, F.col("source"), "plan", tilt=tilts, target=targets
        ),
        max_copies,
    )

    plan_col = unique_column_name(with_sizes, "plan")
    with_plan = _with_source_params(
        with_sizes,
        source,
        plan_col,
        source_size=sizes,
        target=targets,
        tilt=tilts,
        cutoff=cutoffs,
    )
    rate = F.when(
        F.col("size") > 0, _sampling_rate(F.col(plan_col)["tilt"], max_copies)
    ).otherwise(0.0)
    copies = F.floor(rate) + F.when(
        _pareto_priority(rate, random_value) <= F.col(plan_col)["cutoff"], 1
    ).otherwise(0)
    source_stats = {
        "source_size": F.col(plan_col)["source_size"].cast("bigint"),
        "target": F.col(plan_col)["target"],
    }
    mixed = with_plan.withColumns(
        {**source_stats, "rate": rate, "copies": copies.cast("int")}
    )
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).drop(plan_col)


def resample(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row the number of times computed by ``mix_sources``, keeping only the input columns."""
    row_col = unique_column_name(docs, "row")
    mixed = mix_sources(docs.withColumn(row_col, F.struct("*")), weights, **options)
    return mixed.select(
        row_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select(f"{row_col}.*")


def allocate_by_weight(
    amount: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate an amount in proportion to the weights, redistributing any excess over a source's cap to the others."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    allocations = dict.fromkeys(caps, 0.0)
    saturation_order = sorted(
        (name for name in caps if weights.get(name)),
        key=lambda name: caps[name] / weights[name],
    )
    remaining_weight = math.fsum(weights[name] for name in saturation_order)
    for name in saturation_order:
        allocations[name] = float(
            min(
                caps[name],
                amount * weights[name] / max(remaining_weight, weights[name]),
            )
        )
        amount = max(amount - allocations[name], 0.0)
        remaining_weight = remaining_weight - weights[name]
    return allocations


def solve_tilts(
    histogram: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    cap: int,
) -> dict[Source, float]:
    """Solve for the tilt at which each source's expected word count equals its target.

    ``histogram`` has a document ``count`` per ``source`` and ``size``. Sources are disjoint, so the Hessian is
    diagonal and a single aggregation computes a Newton step for all tilts.
    """
    # At these bounds, even a one-word document has a rate of 0 (low) or reaches the cap (high).
    solvers = {
        name: _NewtonSolver(low=-800.0, high=math.log(cap) + 1) for name in sizes
    }
    tilts = {
        name: solver.high if targets[name] else solver.low
        for name, solver in solvers.items()
    }
    solvers = {
        name: solver
        for name, solver in solvers.items()
        if 0 < targets[name] < cap * sizes[name]
    }

    tilt = F.col("plan.tilt")
    expected_words = F.col("count") * F.col("size") * _sampling_rate(tilt, cap)
    curvature = F.when(
        tilt * F.col("size") <= math.log(cap), expected_words * F.col("size")
    ).otherwise(0)
    for _ in range(_MAX_NEWTON_STEPS):
        if not solvers:
            return tilts
        tilts |= {name: solver.tilt for name, solver in solvers.items()}
        with_tilts = _with_source_params(histogram, F.col("source"), "plan", tilt=tilts)
        for name, expected, slope in (
            with_tilts.groupBy("source")
            .agg(F.sum(expected_words), F.sum(curvature))
            .collect()
        ):
            if (
                name in solvers
                and abs(expected - targets[name]) <= _TOLERANCE * targets[name]
            ):
                del solvers[name]
            elif name in solvers:
                solvers[name].step(expected - targets[name], slope)
    raise ArithmeticError(f"the tilts of {len(solvers)} sources did not converge")


@dataclass
class _NewtonSolver:
    """Newton's method for a single tilt, falling back to bisection when a step would leave the bracketing interval."""

    low: float
    high: float
    tilt: float = 0.0

    def step(self, gradient: float, curvature: float) -> None:
        self.low, self.high = (
            (self.low, self.tilt) if gradient > 0 else (self.tilt, self.high)
        )
        proposed = self.tilt - gradient / curvature if curvature else math.inf
        # Round away floating-point noise from Spark's summation order, so that reruns take the same steps.
        self.tilt = (
            float(f"{proposed:.7g}")
            if self.low < proposed < self.high
            else (self.low + self.high) / 2
        )


def _source_sizes(histogram: DataFrame) -> dict[Source, int]:
    word_counts = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("count")))
    sizes = dict(word_counts.orderBy("source").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return sizes


def _sampling_rate(tilt: Column, cap: int) -> Column:
    return F.least(F.exp(tilt * F.col("size")), F.lit(float(cap)))


def _pareto_priority(rate: Column, random_value: Column) -> Column:
    """Return the Pareto sampling priority (Rosen 1997). The lowest are rounded up first; integer rates give null."""
    fraction = rate - F.floor(rate)
    return F.try_divide(random_value * (1 - fraction), (1 - random_value) * fraction)


def _compute_priority_cutoffs(doc_stats: DataFrame, cap: int) -> dict[Source, float]:
    """Find the priority cutoff for rounding up that brings each source's word count closest to its target."""
    rate = _sampling_rate(F.col("plan.tilt"), cap)
    # Wrap the source in a struct so that the join key is null-safe.
    by_priority = doc_stats.filter("size > 0").groupBy(
        F.struct("source", "plan.target").alias("quota"),
        _pareto_priority(rate, F.col("draw")).alias("priority"),
    )
    word_counts = by_priority.agg(
        F.sum(F.floor(rate) * F.col("size")).alias("certain"),
        F.sum("size").alias("extra"),
    )
    word_counts = word_counts.withColumn(
        "extra", F.when(F.isnull("priority"), 0).otherwise(F.col("extra"))
    )
    totals = with_running_totals(
        word_counts, ["quota"], ["priority"], ["certain", "extra"]
    )
    rounded_up = totals.filter(
        "certain_total + extra_before + extra / 2 < quota.target"
    )
    return dict(rounded_up.groupBy("quota.source").agg(F.max("priority")).collect())


def _with_source_params(
    df: DataFrame, source: Column, output_col: str, **params: Mapping[Source, float]
) -> DataFrame:
    """Add a struct column of per-source parameters by broadcast-joining a table of at most ``MAX_SOURCES`` rows."""
    sources = dict.fromkeys(name for values in params.values() for name in values)
    rows = [
        {"source": name} | {param: values.get(name) for param, values in params.items()}
        for name in sources
    ]
    ddl = f"array<struct<source: string, {', '.join(f'{param}: double' for param in params)}>>"
    params_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(nested_literal(rows, ddl)).alias(output_col)
    )
    return df.join(
        F.broadcast(params_df), source.eqNullSafe(F.col(output_col)["source"]), "left"
    )
