"""Column-level building blocks: text, dates, numbers, lookups."""

from touchline.functions.text import WHITESPACE, strip_text, null_tokens_to_null
from touchline.functions.dates import (
    lenient_date,
    season_label,
    day_name,
    month_name,
    is_weekend,
)
from touchline.functions.numbers import (
    id_text,
    lenient_double,
    zero_filled_long,
    nan_to_null,
    lenient_long,
)
from touchline.functions.mapping import map_with_default, map_with_passthrough

__all__ = [
    "WHITESPACE",
    "strip_text",
    "null_tokens_to_null",
    "lenient_date",
    "season_label",
    "day_name",
    "month_name",
    "is_weekend",
    "id_text",
    "lenient_double",
    "zero_filled_long",
    "nan_to_null",
    "lenient_long",
    "map_with_default",
    "map_with_passthrough",
]
