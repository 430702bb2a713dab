"""Named rollup levels, defined as a mapping from level name to grouping columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, grouping, when

Levels = Mapping[str, Sequence[str]]


def grouping_sets(levels: Levels, *common_columns: str) -> list[list[str]]:
    return [[*common_columns, *columns] for columns in levels.values()]


def level_name(levels: Levels, dimensions: Sequence[str]) -> Column:
    """Return a row's rollup level, which distinguishes a null dimension value from a rolled-up one."""

    def is_grouped_by(columns: Sequence[str]) -> Column:
        return reduce(
            and_, (grouping(name) == int(name not in columns) for name in dimensions)
        )

    return coalesce(
        *(when(is_grouped_by(columns), name) for name, columns in levels.items())
    )
