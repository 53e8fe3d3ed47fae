"""Helpers for referencing columns and combining column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, lit, size


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return expr(quoted(name))


def array_of(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into an array of ``element_type``, typed even when ``names`` is empty."""
    return expr(
        f"CAST(array({', '.join(map(quoted, names))}) AS array<{element_type}>)"
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``F.lit`` would need a JVM call and a plan node per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL OR: true if any is true, else null if any is null, else false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL AND: false if any is false, else null if any is null, else true."""
    return reduce(operator.and_, conditions, lit(True))


def count_equal(values: Iterable[Column | str], target: object) -> Column:
    """Count how many of ``values`` equal ``target`` in each row."""
    return size(F.filter(array(*values), lambda value: value == target))
