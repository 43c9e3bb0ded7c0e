"""A short-circuiting cascade of rejection rules, ordered so that cheap, selective rules run first."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let


@dataclass(frozen=True, eq=False)
class Rule:
    """A named predicate that rejects a row when true. A null result does not reject the row."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per row, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        """Rejection rate per nanosecond. For independent rules, descending order minimises the expected cost."""
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[RuleProfile]:
    """Evaluate every rule on every sample row in a single job, timing each evaluation with ``System.nanoTime``."""

    def nano_time(name: str) -> Column:
        return (
            F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
            .cast("bigint")
            .alias(name)
        )

    def aggregate_stats(trial: Column) -> Column:
        return F.array(
            F.avg(trial["rejected"].eqNullSafe(True).cast("int")),
            F.avg(trial["ended"] - trial["began"]),
        )

    def time_rule(rule: Rule) -> Column:
        # The lambda stops subexpression elimination from hoisting shared work out of the timed section.
        return F.struct(
            nano_time("began"),
            let(F.lit(0), lambda _: rule.rejects).alias("rejected"),
            nano_time("ended"),
        )

    trials = sample.select(F.array(*map(time_rule, rules)).alias("trials"))
    stats = trials.agg(
        F.count("*"),
        *(aggregate_stats(F.col("trials")[index]) for index in range(len(rules)))
    ).first()
    return [
        RuleProfile(rule, rate or 0.0, mean_ns or 0.0)
        for rule, (rate, mean_ns) in zip(rules, stats[1:])
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection per cost. Ties, such as rules that rejected nothing, go cheapest first."""
    return [
        profile.rule
        for profile in sorted(
            profiles, key=lambda p: (-p.rejection_per_cost, p.nanoseconds)
        )
    ]


def first_rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are not evaluated."""
    return F.coalesce(
        *(F.when(rule.rejects, rule.name) for rule in rules), F.lit(None).cast("string")
    )
