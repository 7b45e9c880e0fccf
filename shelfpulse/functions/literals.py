"""Build Spark literals from lists and dicts, passing each to the JVM in one call instead of one per element."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, from_json, lit


def typed_literal(value: Any, ddl_type: str) -> Column:
    """Convert a JSON-serializable value to a literal of the given DDL type."""
    return from_json(lit(json.dumps(value)), ddl_type)


def is_in_strings(column: Column | str, values: Iterable[str]) -> Column:
    """Check whether the column, cast to string, is in ``values``."""
    expr = col(column) if isinstance(column, str) else column
    return array_contains(
        typed_literal(list(values), "array<string>"), expr.cast("string")
    )
