"""Helpers for using SQL expressions with the DataFrame API."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping braces to prevent ``${x}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def array_sql(expressions: Iterable[str]) -> str:
    """Wrap SQL expressions in an ``array(...)`` call."""
    return f"array({', '.join(expressions)})"


def inline_rows(columns: Iterable[str], rows: Iterable[Iterable[str]]) -> Column:
    """Build a generator that expands each input row into ``rows`` of SQL expressions.

    Used to unpivot a wide, single-pass aggregate into a long-format report.
    """
    names = list(columns)
    structs = (
        "struct({})".format(
            ", ".join(
                f"{expr} AS `{name}`" for name, expr in zip(names, row, strict=True)
            )
        )
        for row in rows
    )
    return F.expr(f"inline({array_sql(structs)})")


def round_ratio(expression: str, scale: int = 4) -> str:
    """Build SQL that rounds a ratio half to even.

    Floating-point error is rounded away first so that exact ties are detected.
    """
    return f"bround(round({expression}, 13), {scale})"
