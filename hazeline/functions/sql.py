"""Helpers for composing SQL expression strings."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for `agg`, which unlike `selectExpr` doesn't accept strings."""
    return [expr(expression) for expression in expressions]


def literal(value: str | float | date) -> str:
    """Format a Python string, date or number as a SQL string, date or double literal."""
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${...} variable substitution.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"double('{float(value)!r}')"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def total(terms: Iterable[str]) -> str:
    """Sum the terms within a row; 0 if there are none."""
    return "(" + (" + ".join(terms) or "0") + ")"


def array_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def inline_rows(field_lists: Iterable[str]) -> str:
    """Build an `inline` generator that emits one row per field list, e.g. `'temp' AS name, temp AS value`."""
    return f"inline({array_of(f'struct({fields})' for fields in field_lists)})"


def pushdown_barrier(*fields: str) -> str:
    """Wrap aliased fields in a single-row generator to block predicate pushdown.

    Spark pushes a filter through a projection by duplicating the projected expression in the filter. It doesn't do so
    through a generator, so expensive parsing placed here runs once per row however many predicates use the result.
    """
    return inline_rows([", ".join(fields)])
