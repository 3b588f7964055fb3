"""Column-level functions: title keys, scores and parsed list fields."""

from cinelink.functions.fields import (
    at_least,
    cost_ratio,
    known_nonzero,
    list_names,
    profit_flag,
    release_year,
)
from cinelink.functions.text import (
    article_title_key,
    collapse_double_space,
    film_flag,
    film_title_key,
    lower_trim,
    match_tier,
    qualifier_year,
    strip_film_qualifier,
    strip_punctuation,
    strip_source_prefix,
)

__all__ = [
    "article_title_key",
    "at_least",
    "collapse_double_space",
    "cost_ratio",
    "film_flag",
    "film_title_key",
    "known_nonzero",
    "list_names",
    "lower_trim",
    "match_tier",
    "profit_flag",
    "qualifier_year",
    "release_year",
    "strip_film_qualifier",
    "strip_punctuation",
    "strip_source_prefix",
]
