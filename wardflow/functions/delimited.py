"""Column expressions for splitting a CSV line into fields.

``from_csv`` is unsuitable here: it does not expose a line's field count, and its trimming also strips tabs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    transform,
    when,
)

from wardflow.functions.text import null_if_in

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Each match is a comma and the field after it; group 1 captures the field without its enclosing quotes.
_PADDED_FIELD = rf',(?: *+")?+((?<="){_QUOTED_TEXT}|[^,]*+)[^,]*+'
_TRIMMED_FIELD = rf', *+"?+((?<="){_QUOTED_TEXT}|(?: *+[^, ]++)*+)[^,]*+'

# Lines whose quotes are safe to strip: quotes enclose whole, comma-free fields, and spaces appear only inside quotes.
_SIMPLE_FIELD_PATTERN = r'(?:"[^",]*+"|[^", ]*+)'
_SIMPLE_LINE_PATTERN = rf"\A{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+\z"


def split_fields(
    line: Column | str, *, trim: bool, null_marks: Sequence[str] = ()
) -> Column:
    """Split a CSV line into an array of fields. An empty line yields one field.

    A field that starts with a double quote, after any leading spaces, extends to its closing quote or, if unclosed, to
    the end of the line. Quotes are escaped by doubling; backslashes are literal. ``trim`` strips the spaces around
    unquoted fields. Parsed fields that equal one of ``null_marks``, quoted or not, become null.
    """

    def unescape_field(field: Column) -> Column:
        return replace(null_if_in(field, null_marks), lit('""'), lit('"'))

    def parse_unquoted_field(field: Column) -> Column:
        return null_if_in(F.trim(field) if trim else field, null_marks)

    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(_TRIMMED_FIELD if trim else _PADDED_FIELD)
    )
    simple_fields = split(replace(line, lit('"')), ",")
    return (
        when(
            ~contains(line, lit('"')), transform(split(line, ","), parse_unquoted_field)
        )
        .when(
            regexp_like(line, lit(_SIMPLE_LINE_PATTERN)),
            transform(simple_fields, lambda field: null_if_in(field, null_marks)),
        )
        .otherwise(transform(regex_fields, unescape_field))
    )


def passes_fast_schema_check(
    line: Column | str, integer_flags: Sequence[bool], null_marks: Sequence[str]
) -> Column:
    """Check that a line has one field per entry in ``integer_flags``, with an integer or null marker where flagged.

    This does not extract the fields, which makes it ten times as fast as splitting. It never accepts an invalid line,
    but rejects a few valid ones, such as those with integers longer than 18 digits.
    """
    value_pattern = "|".join(["[+-]?[0-9]{1,18}+", *map(re.escape, null_marks)])
    integer_pattern = rf' *+(?:"(?:{value_pattern})"|{value_pattern}) *+'
    string_pattern = rf'(?: *+"{_QUOTED_TEXT})?+[^,]*+'
    line_pattern = ",".join(
        integer_pattern if is_integer else string_pattern
        for is_integer in integer_flags
    )
    return regexp_like(line, lit(rf"\A{line_pattern}\z"))
