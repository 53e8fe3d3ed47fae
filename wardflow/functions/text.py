"""String cleaning: whitespace trimming, missing-value placeholders and column name normalisation."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    substring,
    transform,
    translate,
    trim,
    when,
)

from wardflow.schema import MISSING_PLACEHOLDER

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ANY_WHITE_SPACE = r"\p{IsWhite_Space}*+"
_INVALID_NAME_CHAR = "[^a-z0-9_]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. ``F.trim`` would leave tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_in(text: Column, marks: Sequence[str]) -> Column:
    """Replace exact matches of ``marks`` with null. Matching is case- and whitespace-sensitive."""
    if len(marks) <= 2:
        return reduce(nullif, map(lit, marks), text)
    return when(~text.isin(*marks), text)


def tidy(text: Column, marks: Sequence[str] = (MISSING_PLACEHOLDER,)) -> Column:
    """Strip the text, returning null if it is blank or one of ``marks``. A padded placeholder is not nulled."""
    # Stripping is expensive, so skip it when the text starts and ends with visible ASCII characters.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    nullified = null_if_in(text, marks)
    # The lambda keeps Spark from fusing dozens of these into one generated method, too long for the JIT compiler.
    stripped = transform(array(nullified), lambda value: nullif(strip(value), lit("")))[
        0
    ]
    return when(is_trimmed, nullified).when(text.isNotNull(), stripped)


def is_missing(text: Column) -> Column:
    """Return whether :func:`tidy` would give null. Skips stripping if the first character is visible ASCII."""
    return (
        text.isNull()
        | (text == MISSING_PLACEHOLDER)
        | (~text.between("!", "~") & (strip(text) == ""))
    )


def clean_category(
    text: Column, default: str, marks: Sequence[str] = ("", MISSING_PLACEHOLDER)
) -> Column:
    """Trim spaces, then replace null and any of ``marks`` with ``default``."""
    return coalesce(null_if_in(trim(text), marks), lit(default))


def matches_any_word(text: Column, *words: str, any_padding: bool = False) -> Column:
    """Return whether the text equals one of the ASCII ``words``, ignoring case and surrounding spaces.

    With ``any_padding``, all surrounding Unicode whitespace is ignored.
    """
    padding = _ANY_WHITE_SPACE if any_padding else " *+"
    alternatives = "|".join(map(re.escape, words))
    return regexp_like(text, lit(rf"\A{padding}(?i:{alternatives}){padding}\z"))


def normalized_name(header: Column) -> Column:
    """Normalise a header to a plain SQL identifier: `` Score (%)`` becomes ``score_``."""
    return regexp_replace(
        translate(lower(strip(header)), " ", "_"), _INVALID_NAME_CHAR, ""
    )


def normalize_name(header: str) -> str:
    """Normalise a schema field name. This is the Python string equivalent of :func:`normalized_name`."""
    return re.sub(
        _INVALID_NAME_CHAR, "", header.strip(WHITE_SPACE).lower().replace(" ", "_")
    )
