"""Title normalization: the join keys that link films to encyclopedia articles.

All functions map a Column to a Column with Spark built-ins, so they run inside
whole-stage code generation. A null title always gives a null result, except
for the film flag, which is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from titles before matching: ! " : ; , . -
PUNCTUATION = '!":;,.-'

# Prefix that the dump puts in front of every page title.
SOURCE_PREFIX = "Wikipedia: "

# Tag word that marks a film page in a bracketed title qualifier, as in "(2003 film)".
FILM_TAG = "film"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: Column | str) -> Column:
    """Lower-case with Spark's locale-independent full Unicode mapping, then strip outer U+0020."""
    return F.trim(F.lower(_col(c)))


def strip_punctuation(c: Column | str, chars: str = PUNCTUATION) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def collapse_double_space(c: Column | str) -> Column:
    """Replace non-overlapping pairs of spaces by one space in a single left-to-right pass.

    A run of n spaces becomes ceil(n / 2) spaces; tabs and other blanks stay.
    """
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def strip_source_prefix(c: Column | str, prefix: str = SOURCE_PREFIX) -> Column:
    """Delete every occurrence of the dump's page-title prefix (case-sensitive, anywhere)."""
    return F.replace(_col(c), F.lit(prefix))


def _qualifier_pattern(tag: str) -> str:
    # From the first "(" that has a later "<tag>)" through the last "<tag>)", across lines.
    return r"(?s)\(.*" + tag + r"\)"


def strip_film_qualifier(c: Column | str, tag: str = FILM_TAG) -> Column:
    """Delete the greedy span from the first "(" to the last "film)"."""
    return F.regexp_replace(_col(c), _qualifier_pattern(tag), "")


def film_flag(c: Column | str, tag: str = FILM_TAG) -> Column:
    """True when the title holds "(" followed later by "film)"; false otherwise, also for null."""
    return F.coalesce(_col(c).rlike(_qualifier_pattern(tag)), F.lit(False))


def qualifier_year(c: Column | str, tag: str = FILM_TAG) -> Column:
    """The four ASCII digits of the first "(DDDD film)" as an int, else null."""
    digits = F.regexp_extract(_col(c), r"\(([0-9]{4}) " + tag + r"\)", 1)
    return F.when(digits != "", digits.cast("int"))


def film_title_key(c: Column | str, trim_first: bool = True) -> Column:
    """Join key of a film title: lower-case, trim, delete punctuation, collapse space pairs.

    Films trim before deleting punctuation, so "Go !" keeps a trailing space
    ("go "). ``trim_first=False`` trims last instead, as article keys do.
    """
    if trim_first:
        return collapse_double_space(strip_punctuation(lower_trim(c)))
    return F.trim(collapse_double_space(strip_punctuation(F.lower(_col(c)))))


def article_title_key(c: Column | str, tag: str = FILM_TAG, prefix: str = SOURCE_PREFIX) -> Column:
    """Join key of an article title.

    Steps, in order: delete the source prefix, delete the film qualifier,
    delete punctuation, collapse space pairs, lower-case, trim outer spaces.
    """
    cleaned = strip_film_qualifier(strip_source_prefix(c, prefix), tag)
    return F.trim(F.lower(collapse_double_space(strip_punctuation(cleaned))))


def match_tier(flag: Column, year: Column) -> Column:
    """Article class for matching: 1 film page with a year, 2 film page without, 3 any other page."""
    return F.when(flag & year.isNotNull(), F.lit(1)).when(flag, F.lit(2)).otherwise(F.lit(3))


def text_words(c: Column | str) -> Column:
    """The words of a text in order, lower-cased: the longest runs of Unicode letters, marks and numbers."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
