"""Helpers for building column expressions as SQL strings."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``agg`` or ``select``: ``aliased_exprs(n="count(*)")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def text_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_string_list(values: Iterable[str]) -> str:
    return ", ".join(map(text_literal, values))


def normalize_text(text: str, common_values: Collection[str] = ()) -> str:
    """Trim spaces and lowercase a feed value for comparison.

    ``common_values`` are already normalized and pass through unchanged. All known values are ASCII,
    so this avoids ``lower``, which takes seconds to load its Unicode tables on each new executor.
    """
    normalized = f"translate(trim({text}), '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        f"IF({text} IN ({sql_string_list(common_values)}), {text}, {normalized})"
        if common_values
        else normalized
    )


def is_finite(number: str) -> str:
    """Check that the number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def floor_to(value: str, width: int | str) -> str:
    """Round an integer down to a multiple of ``width``. Negative values also round down."""
    return f"({value} - pmod({value}, {width}))"
