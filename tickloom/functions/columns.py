"""Helpers for quoting column names and building array literals.

Tickers and line items are used as column names, so a name can contain any character.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots, slashes or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name; return a Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal, avoiding the JVM call per element that ``lit`` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
