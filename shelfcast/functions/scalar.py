"""Row-level column expressions. Nulls propagate unless a function documents otherwise."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder category for nulls in composite keys and label encodings.
MISSING_CATEGORY = "nan"


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def number(value: float | None) -> Column:
    """Return a double literal, or a null of type double if the value is ``None``."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark counts, averages and sorts NaN as a regular value."""
    return F.nanvl(col, number(None))


def sentinel_to_null(col: ColumnOrName, sentinel: float = 0) -> Column:
    """Replace a sentinel value that marks missing data with null."""
    value = column(col)
    return F.when(value != sentinel, value)


def recode(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map values using ``mapping``. Unmapped values become null."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), col
    )


def override_where(col: ColumnOrName, condition: Column, value: str | float) -> Column:
    """Return ``value`` where the condition is true, and the original value where it is false or null."""
    return F.when(condition, value).otherwise(column(col))


def threshold_flag(col: ColumnOrName, below: float) -> Column:
    """Return 1 for values strictly below the threshold and 0 otherwise, including for nulls."""
    return F.when(column(col) < below, 1).otherwise(0)


def equality_flag(col: ColumnOrName, value: str | float) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, including for nulls."""
    return column(col).eqNullSafe(value).cast("int")


def prefix(col: ColumnOrName, n: int) -> Column:
    """Return the first ``n`` code points of a string, or the whole string if it is shorter."""
    return F.substring(col, 1, n)


def as_category(col: ColumnOrName) -> Column:
    """Cast to string, replacing nulls with ``MISSING_CATEGORY``. The result is never null."""
    return F.coalesce(column(col).cast("string"), F.lit(MISSING_CATEGORY))


def cross_key(cols: Iterable[ColumnOrName], sep: str = "_") -> Column:
    """Build a composite string key. Different values collide if they concatenate to the same string."""
    return F.concat_ws(sep, *map(as_category, cols))


def years_since(col: ColumnOrName, as_of: int) -> Column:
    """Return the age as of a fixed reporting year, so that results do not depend on the run date."""
    return F.try_subtract(F.lit(as_of), col)


def log_transform(col: ColumnOrName) -> Column:
    """Return ``ln(1 + x)``, or null for ``x <= -1``."""
    return F.log1p(col)


def inverse_log_transform(col: ColumnOrName) -> Column:
    """Return ``exp(x) - 1``, the inverse of ``log_transform``."""
    return F.expm1(col)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return F.try_divide(numerator, denominator)


def product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two columns as doubles to avoid integer overflow."""
    return column(left).cast("double") * column(right)


def bin_fixed(col: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the right-closed bin containing the value, or null if it is out of range."""
    value = column(col)
    bin_expr = F.when(value <= edges[0], number(None))
    for index, upper in enumerate(edges[1:]):
        bin_expr = bin_expr.when(value <= upper, float(index))
    return bin_expr


def clip(col: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip values to ``[lower, upper]``. If ``lower > upper``, the upper bound takes precedence."""
    value = column(col)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, number(lower)), number(upper))
    )


def seeded_row_hash(row_id: ColumnOrName, seed: int | str) -> Column:
    """Return the first 32 bits of the MD5 of ``seed:row_id``, a per-row hash that is reproducible outside Spark."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(row_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fold(row_id: ColumnOrName, seed: int | str, n_folds: int) -> Column:
    """Return the row's fold, computed as ``seeded_row_hash`` modulo ``n_folds``."""
    return (seeded_row_hash(row_id, seed) % n_folds).cast("int")
