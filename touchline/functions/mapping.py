"""Literal lookups, folded into constant maps by Catalyst."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_map(mapping: Mapping[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def map_with_default(col: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Case-sensitive lookup; unmapped values and null give ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), F.lit(default))


def map_with_passthrough(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Case-sensitive lookup; unmapped values and null are kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(_literal_map(mapping), c), c)
