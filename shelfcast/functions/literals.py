"""Literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
