"""Tests that the item lookup includes item/outlet type encodings, even when cross keys collide."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.scalar import cross_key
from shelfcast.operators.lookup import Lookup
from shelfcast.plans import feature_lookups
from shelfcast.plans.recipe import ITEM, OUTLET, OUTLET_TYPE, SALES, VISIBILITY, WEIGHT
from shelfcast.sources.literal import create_literal_df
from tests.support import get_executed_plan


@pytest.mark.parametrize("keep_lone_values", [True, False])
def test_colliding_cross_keys_map_to_all_items_without_collecting_items(
    spark, monkeypatch, keep_lone_values
):
    pairs = [
        ("ñ", "bb_c"),
        ("ñ_bb", "c"),
        (None, "x"),
        ("nan", "x"),
        (None, "y"),
        (None, "y"),
        ("", "z"),
        ("", "z"),
    ]
    df = create_literal_df(
        spark, [*pairs, ("lone", None)], f"{ITEM} string, {OUTLET_TYPE} string"
    )
    df = df.withColumns(
        {OUTLET: F.lit("o"), **dict.fromkeys((SALES, VISIBILITY, WEIGHT), F.lit(1.0))}
    )
    monkeypatch.setattr(Lookup, "store", lambda table, by: table)
    lookup_df = feature_lookups._build_item_lookup(
        df, F.sum(SALES), cross_key([ITEM, OUTLET_TYPE]), keep_lone_values
    )

    assert dict(
        lookup_df.select(ITEM, feature_lookups.ITEM_PAIR_ENCODINGS).collect()
    ) == {
        "ñ": {"ñ_bb_c": 2},
        "ñ_bb": {"ñ_bb_c": 2},
        None: {"nan_x": 2, "nan_y": 2},
        "nan": {"nan_x": 2},
        "": {"_z": 2},
        "lone": {"lone_nan": 1} if keep_lone_values else None,
    }
    assert set(
        re.findall(
            r"(?:ObjectHash|Sort)Aggregate\(keys?=\[(\w+)", get_executed_plan(lookup_df)
        )
    ) == {ITEM}
