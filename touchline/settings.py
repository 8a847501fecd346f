"""What a caller can set for a refresh: quality rules and label mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from touchline import defaults


@dataclass(frozen=True)
class RefreshSettings:
    """Rules and mappings of one refresh; each defaults to the library's own.

    Rules are tuples: null (table, column), range (table, column, lowest,
    highest), referential (table, column, parent table, parent column) and
    duplicate (table, key columns). Rules on absent tables or columns are
    skipped.
    """

    null_rules: Sequence[tuple] = tuple(defaults.NULL_RULES)
    range_rules: Sequence[tuple] = tuple(defaults.RANGE_RULES)
    referential_rules: Sequence[tuple] = tuple(defaults.REFERENTIAL_RULES)
    duplicate_rules: Sequence[tuple] = tuple(defaults.DUPLICATE_RULES)
    positions: Mapping[str, str] = field(default_factory=lambda: defaults.POSITION_MAP)
    other_position: str = defaults.POSITION_DEFAULT
    countries: Mapping[str, str] = field(default_factory=lambda: defaults.COUNTRY_CODES)
