"""Build the full table of 56 features.

All cross-row statistics are aggregated into one lookup per key. The input is then joined once
with each lookup, and is shuffled only for lookups that are too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.columns import FOLD, IS_TRAIN, LABEL, ROW_KEY
from shelfcast.functions.aggregates import get_out_of_fold_stat
from shelfcast.functions.scalar import alias_columns, quoted, safe_divide
from shelfcast.functions.sketches import approx_distinct, approx_percent_rank
from shelfcast.operators.encoding import out_of_fold_encodings
from shelfcast.operators.keys import cross_keys
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.rows import (
    repartition_for_parallelism,
    fill_scalar,
    add_interactions,
)
from shelfcast.operators.scaling import standardize
from shelfcast.plans import definitions, recipe
from shelfcast.plans.feature_lookups import (
    SIZE_MODE,
    ITEM_PAIR,
    ITEM_PAIR_ENCODINGS,
    PRICE_SKETCH_POINTS,
    fit_lookups,
)
from shelfcast.plans.recipe import ITEM, OUTLET, OUTLET_TYPE, PRICE, SALES, VISIBILITY
from shelfcast.plans.repair import impute_outlet_size
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store
from shelfcast.sources.tables import LABELLED_SCHEMA

_LEADING_COLUMNS = (*ROW_KEY, ITEM, OUTLET, LABEL)


@dataclass(frozen=True)
class FeatureSpec:
    """Extra numeric input columns (``further``) to pass through unchanged alongside the 56 features."""

    further: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names in order. Extra columns get trailing underscores to resolve name collisions."""
        names = list(recipe.FEATURE_NAMES)
        for name in self.further:
            while name.lower() in map(str.lower, (*_LEADING_COLUMNS, *names)):
                name += "_"
            names.append(name)
        return tuple(names)

    @property
    def further_names(self) -> tuple[str, ...]:
        """The names of the extra columns in the feature table."""
        return self.names[len(recipe.FEATURE_NAMES) :]


DEFAULT_FEATURE_SPEC = FeatureSpec()


@dataclass(frozen=True)
class FeatureModel:
    """Fitted feature state: the global mean sales (the prior) and the lookups by name."""

    prior: float | None
    lookups: dict[str, Lookup]

    @classmethod
    def fit(
        cls, preprocessed_df: DataFrame, for_later_batches: bool = False
    ) -> FeatureModel:
        """Fit on the output of ``preprocess_rows``, which should be materialized because it is scanned several times.

        Data needed only for unseen rows is omitted unless ``for_later_batches`` is set.
        """
        prior, n_outlet_types = preprocessed_df.agg(
            F.avg(SALES), approx_distinct(OUTLET_TYPE)
        ).first()
        encodings = out_of_fold_encodings(
            SALES, FOLD, recipe.N_FOLDS, prior, recipe.SMOOTHING
        )
        return cls(
            prior,
            fit_lookups(preprocessed_df, encodings, n_outlet_types, for_later_batches),
        )

    def transform(
        self, preprocessed_df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Return each row's key, identifiers, label and 56 features, followed by ``passthrough_cols``."""
        lookups = dict(self.lookups)
        size_imputed_df = impute_outlet_size(preprocessed_df, lookups.pop(SIZE_MODE))
        df = join_lookups(size_imputed_df, *lookups.values(), fold=FOLD).withColumns(
            definitions.item_imputation_exprs()
        )
        if ITEM_PAIR not in lookups:
            pair_encoding = F.try_element_at(
                ITEM_PAIR_ENCODINGS, cross_keys(recipe.TARGET_ENCODED_PAIRS)[ITEM_PAIR]
            )
            is_per_fold = isinstance(
                lookups[ITEM].table.schema[ITEM_PAIR_ENCODINGS].dataType.valueType,
                ArrayType,
            )
            df = df.withColumn(
                f"{ITEM_PAIR}_te",
                (
                    get_out_of_fold_stat(pair_encoding, FOLD)
                    if is_per_fold
                    else pair_encoding
                ),
            )
        df = fill_scalar(
            df, recipe.SALES_STATISTICS, self.prior, where=~F.col(IS_TRAIN)
        )
        df = fill_scalar(df, recipe.TARGET_ENCODING_COLS, self.prior)

        approx_ranks = {
            name: approx_percent_rank(PRICE, f"{name}_sketch", PRICE_SKETCH_POINTS)
            for name in recipe.PRICE_RANKS
            if name not in lookups
        }
        derived_cols = {
            **definitions.outlet_flag_exprs(),
            **definitions.price_transform_exprs(),
            **approx_ranks,
            "item_visibility_meanratio": safe_divide(VISIBILITY, "mean_visibility"),
            "visibility_vs_outlet": safe_divide(VISIBILITY, "outlet_mean_visibility"),
            "item_mrp_vs_category": safe_divide(PRICE, "category_mean_mrp"),
        }
        df = definitions.with_label(
            add_interactions(df.withColumns(derived_cols), recipe.INTERACTIONS)
        )
        feature_exprs = (
            f"CAST({name} AS DOUBLE) AS {name}" for name in recipe.FEATURE_NAMES
        )
        return df.selectExpr(*_LEADING_COLUMNS, *feature_exprs, *passthrough_cols)


def preprocess_rows(df: DataFrame) -> DataFrame:
    """Apply the row-level transforms: derive the category, normalise fat content and assign the encoding fold."""
    return definitions.with_encoding_fold(definitions.with_category(df))


def feature_table(df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> DataFrame:
    """Fit the feature model on the training and scoring rows, then transform those same rows."""
    extra_cols = {
        f"_further_{index}": F.col(quoted(name))
        for index, name in enumerate(spec.further)
    }
    preprocessed_df = materialize(
        preprocess_rows(
            repartition_for_parallelism(
                df.select(*ROW_KEY, *LABELLED_SCHEMA.names, *alias_columns(extra_cols))
            )
        )
    )
    return (
        FeatureModel.fit(preprocessed_df)
        .transform(preprocessed_df, *extra_cols)
        .toDF(*_LEADING_COLUMNS, *spec.names)
    )


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row's identifiers, label and 56 features, and return the stored table."""
    return Store.at(spark, output_dir).build(
        lambda: feature_table(definitions.read_all_rows(spark, data_dir))
    )


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 56 features, median-imputed and standardised with training statistics, and the unscaled label."""
    return standardize(
        build_features(spark, data_dir).drop(ITEM, OUTLET),
        recipe.FEATURE_NAMES,
        IS_TRAIN,
    )
