"""Column expressions over texts and arrays, made of built-in functions only."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def nested_literal(value: Any, ddl: str) -> Column:
    """A literal of a nested type, from lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def null_to_empty(text: Column) -> Column:
    """The text, with the empty one for null."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """The array of a text's words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """How often a regular expression matches; 0 in a null text."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )


def extract_host(url: Column) -> Column:
    """The host name in a URL, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(null_to_empty(url), _HOST, 1))


def binary_search_floor(ascending: Column, value: Column) -> Column:
    """By binary search, the zero-based place of the last element that does not exceed ``value``, or -1."""

    def advance(place: Column, power: Column) -> Column:
        further = place + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(ascending, further) <= value, further).otherwise(place)

    powers = F.sequence(
        F.log2(F.array_size(ascending) + 1).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(powers, F.lit(-1), advance)
