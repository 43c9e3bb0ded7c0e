"""SQL equivalents of the jobs in ``repair``."""

from shelfcast.plans.definitions_sql import ALL_ROWS, CATEGORISED_ROWS, over_partition

_NUMERIC_COLS = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_establishment_year",
)

_ROWS_WITH_GROUP_STATS = f"""
SELECT *,
       {over_partition("item_identifier", "avg(item_weight)")} AS mean_weight,
       {over_partition("item_identifier", "avg(nullif(item_visibility, 0))")} AS mean_visibility
FROM ({CATEGORISED_ROWS})
LEFT JOIN (
    SELECT outlet_type, outlet_size AS commonest_size
    FROM ({ALL_ROWS})
    WHERE outlet_size IS NOT NULL
    GROUP BY outlet_type, outlet_size
    QUALIFY row_number() OVER (PARTITION BY outlet_type ORDER BY count(*) DESC, outlet_size) = 1
) USING (outlet_type)
"""

IMPUTED_ROWS = f"""
SELECT * EXCLUDE (mean_weight, mean_visibility, commonest_size)
         REPLACE (coalesce(item_weight, mean_weight) AS item_weight,
                  coalesce(nullif(item_visibility, 0), mean_visibility) AS item_visibility,
                  coalesce(outlet_size, commonest_size) AS outlet_size)
FROM ({_ROWS_WITH_GROUP_STATS})
"""

ROWS_MISSING_AFTER_IMPUTATION = f"""
SELECT is_train, row_id, item_identifier, outlet_identifier,
       item_weight IS NULL AS lacks_weight,
       item_visibility IS NULL AS lacks_visibility,
       outlet_size IS NULL AS lacks_size
FROM ({IMPUTED_ROWS})
WHERE lacks_weight OR lacks_visibility OR lacks_size
"""

ITEM_MEANS = f"""
SELECT item_identifier,
       count(item_weight) AS n_weights,
       avg(item_weight) AS mean_weight,
       count(nullif(item_visibility, 0)) AS n_visibilities,
       avg(nullif(item_visibility, 0)) AS mean_visibility
FROM ({ALL_ROWS})
WHERE item_identifier IS NOT NULL
GROUP BY item_identifier
"""

IMPUTED_WEIGHTS = f"""
SELECT is_train, row_id,
       coalesce(r.item_weight, mean_weight) AS item_weight,
       r.item_weight IS NULL AND mean_weight IS NOT NULL AS was_filled
FROM ({_ROWS_WITH_GROUP_STATS}) r
"""

IMPUTED_SIZES = f"""
SELECT is_train, row_id, coalesce(outlet_size, commonest_size) AS outlet_size, commonest_size
FROM ({_ROWS_WITH_GROUP_STATS})
"""

IMPUTED_VISIBILITIES = f"""
SELECT is_train, row_id, filled AS item_visibility, filled / nullif(mean_visibility, 0) AS item_visibility_meanratio
FROM (SELECT *, coalesce(nullif(item_visibility, 0), mean_visibility) AS filled FROM ({_ROWS_WITH_GROUP_STATS}))
"""

NORMALISED_FAT_CONTENT = f"SELECT is_train, row_id, item_category, item_fat_content FROM ({CATEGORISED_ROWS})"


def impute_median_sql(source_query: str, cols: tuple[str, ...]) -> str:
    """Build a query that imputes nulls in ``cols`` with the training medians."""
    median_exprs = ", ".join(f"median(CAST({col} AS DOUBLE)) AS {col}" for col in cols)
    imputed_exprs = ", ".join(
        f"CASE WHEN m.{col} IS NOT NULL THEN coalesce(r.{col}, m.{col}) END AS {col}"
        for col in cols
    )
    return f"""
    WITH raw AS ({source_query})
    SELECT r.* REPLACE ({imputed_exprs}) FROM raw r, (SELECT {median_exprs} FROM raw WHERE is_train) m
    """


def standardise_sql(source_query: str, cols: tuple[str, ...]) -> str:
    """Build a query that median-imputes and standardises ``cols`` using training statistics."""
    mean_exprs = ", ".join(
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) ELSE favg({c}) END AS {c}"
        for c in cols
    )
    stddev_exprs = ", ".join(
        f"CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END AS {c}"
        for c in cols
    )
    scaled_exprs = ", ".join(f"(f.{col} - m.{col}) / d.{col} AS {col}" for col in cols)
    return f"""
    WITH filled AS ({impute_median_sql(source_query, cols)})
    SELECT f.* REPLACE ({scaled_exprs})
    FROM filled f, (SELECT {mean_exprs} FROM filled WHERE is_train) m, (SELECT {stddev_exprs} FROM filled WHERE is_train) d
    """


_RAW_NUMERIC_ROWS = (
    f"SELECT is_train, row_id, {', '.join(_NUMERIC_COLS)} FROM ({ALL_ROWS})"
)

MEDIAN_IMPUTED_ROWS = impute_median_sql(_RAW_NUMERIC_ROWS, _NUMERIC_COLS)

STANDARDISED_ROWS = standardise_sql(_RAW_NUMERIC_ROWS, _NUMERIC_COLS)
