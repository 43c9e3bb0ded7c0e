"""Subqueries and expressions shared by the reference SQL of several jobs."""


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in ``expr``."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def log1p(expr: str) -> str:
    """Return SQL for ``ln(1 + expr)``, or null where that is undefined."""
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END"


def fold(seed: int | str, n_folds: int = 5) -> str:
    """Return SQL that assigns each row to a fold by hash. ``seed`` may be a literal or a column name."""
    return f"CAST(CAST('0x' || substr(md5({seed} || ':' || row_id), 1, 8) AS BIGINT) % {n_folds} AS INTEGER)"


def over_partition(key: str, aggregate: str) -> str:
    """Return SQL for a window aggregate partitioned by ``key``, or null where the key is null."""
    return f"CASE WHEN {key} IS NOT NULL THEN {aggregate} OVER (PARTITION BY {key}) END"


SINGLE_KEYS = (
    "item_type",
    "outlet_identifier",
    "item_category",
    "outlet_type",
    "outlet_location_type",
    "item_identifier",
)
PAIR_KEYS = {
    f"{first}_x_{second}": f"coalesce({first}, 'nan') || '_' || coalesce({second}, 'nan')"
    for first, second in (
        ("item_identifier", "outlet_identifier"),
        ("item_identifier", "outlet_type"),
        ("item_category", "outlet_identifier"),
        ("item_category", "outlet_type"),
        ("item_type", "outlet_type"),
        ("item_fat_content", "outlet_type"),
    )
}

_NAN_TO_NULL_INPUTS = ", ".join(
    f"{nan_to_null(name)} AS {name}"
    for name in ("item_weight", "item_visibility", "item_mrp")
)
NAN_TO_NULL_COLUMNS = (
    f"{_NAN_TO_NULL_INPUTS}, {nan_to_null('item_outlet_sales')} AS item_outlet_sales"
)

ALL_ROWS = f"""
SELECT true AS is_train, * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM train_rows
UNION ALL BY NAME
SELECT false AS is_train, * REPLACE ({_NAN_TO_NULL_INPUTS}) FROM score_rows
"""

CATEGORISED_ROWS = f"""
SELECT * REPLACE (CASE WHEN substr(item_identifier, 1, 2) = 'NC' THEN 'Non-Edible'
                       WHEN item_fat_content IN ('Low Fat', 'low fat', 'LF') THEN 'Low Fat'
                       WHEN item_fat_content IN ('Regular', 'reg') THEN 'Regular' END AS item_fat_content),
       substr(item_identifier, 1, 2) AS item_category
FROM ({ALL_ROWS})
"""

ROWS_WITH_FOLD = f"SELECT *, CASE WHEN is_train THEN {fold(42)} END AS fold FROM ({CATEGORISED_ROWS})"

PRIOR = f"(SELECT avg({nan_to_null('item_outlet_sales')}) FROM train_rows)"
