"""Scores and parsed fields of a film record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(15,4)"

# Each embedded list is a JSON-like array of objects; only the names are kept.
NAMED_LIST_DDL = "array<struct<name:string>>"
NAMED_OBJECT_DDL = "struct<name:string>"

# A Unicode noncharacter, never valid in interchanged text, as the name of an object behind each parsed value.
_END = '{"name": "\ufdd3"}'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_value(text: Column, ddl: str, end: str, options: dict[str, str]) -> Column:
    """The JSON value that is the whole text; null when anything follows it.

    The parser ignores what follows a complete value. So the text is made the first of two elements of
    an array, and ``end``, a value of the same type that no text holds, has to come out as the second.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f", {end}]")), f"array<{ddl}>", options)
    return F.when((F.size(values) == 2) & (values[1] == F.from_json(F.lit(end), ddl)), values[0])


def cost_ratio(budget: Column | str = "budget", revenue: Column | str = "revenue") -> Column:
    """Budget over revenue as decimal(15,4), rounded half up from the double quotient.

    Null unless revenue > 0 and budget is known; also null when the quotient
    is NaN, infinite or too large for the decimal type. Lower is better.
    """
    b, r = _col(budget), _col(revenue)
    quotient = b.cast("double") / r.cast("double")
    return F.when((r > 0) & b.isNotNull(), quotient.try_cast(RATIO_TYPE))


def profit_flag(ratio: Column | str = "ratio") -> Column:
    """True when the rounded ratio is below 1, false from 1 up, null for a null ratio."""
    return _col(ratio) < F.lit(1)


def release_year(c: Column | str = "release_date") -> Column:
    """Calendar year of a date (or of text that casts to one); null when unknown."""
    col = _col(c)
    return F.year(col.try_cast("date"))


def list_names(c: Column | str) -> Column:
    """Names from an embedded list such as "[{'id': 1, 'name': 'Drama'}]", in list order.

    Single or double quotes are both accepted. A lone object is a one-element
    list, so "{}" gives [null]; "[]" gives []. Null, empty or unparsable text
    (Python None values, backslash-x escapes, anything after the list) gives null.
    """
    text, options = _col(c), {"allowSingleQuotes": "true"}
    names = _only_value(text, NAMED_LIST_DDL, f"[{_END}]", options).getField("name")
    lone = _only_value(text, NAMED_OBJECT_DDL, _END, options)
    return F.when(text.rlike(r"^\s*\{"), F.when(lone.isNotNull(), F.array(lone.getField("name")))).otherwise(names)


def object_id(c: Column | str) -> Column:
    """The integer ``id`` of an embedded object such as "{'id': 7, 'name': 'Trilogy', 'poster_path': None}".

    Null for null text, for text that is not one such object, and for an id that is not an integer.
    """
    # Only the id is read, so it does no harm that a name may hold such a word after a comma, too.
    text = _col(c)
    for word, value in (("None", "null"), ("True", "true"), ("False", "false")):
        text = F.regexp_replace(text, r"([:,\[]\s*)" + word + r"(?=\s*[,}\]])", "$1" + value)
    options = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}
    return F.when(text.rlike(r"^\s*\{"), _only_value(text, "struct<id:bigint,name:string>", _END, options).getField("id"))


def at_least(c: Column | str, floor: float) -> Column:
    """``c >= floor`` that never holds for null or NaN (Spark orders NaN above every number)."""
    col = _col(c)
    return (col >= F.lit(floor)) & ~F.isnan(col)


def known_nonzero(c: Column | str) -> Column:
    """Not null and not 0 (NaN counts as non-zero)."""
    col = _col(c)
    return col.isNotNull() & (col != 0)
