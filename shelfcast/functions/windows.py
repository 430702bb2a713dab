"""Window specs and aggregates partitioned by series.

They are only applied to daily aggregates, so the size of a window partition is bounded by the
number of days, regardless of how many sales rows the series has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.functions.exact import coalesce_zero
from shelfcast.schemas import SERIES_KEY


def series_window(order_by: Sequence[str | Column] = ("sale_date",)) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(*order_by)


def whole(window: WindowSpec) -> WindowSpec:
    """Return a frame over the entire partition, keeping the window's ordering to avoid a second sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows(window: WindowSpec, skip: int = 0) -> WindowSpec:
    """Return a frame over all preceding rows, excluding the nearest ``skip``."""
    return window.rowsBetween(Window.unboundedPreceding, -1 - skip)


def trailing_sum(value: Column, window: WindowSpec, num_rows: int) -> Column:
    """Sum a decimal or integer column over up to ``num_rows`` preceding rows, returning 0 if there are none.

    Spark recomputes a sliding frame for every row, whereas two running totals cost two additions per row.
    """
    return coalesce_zero(F.sum(value).over(preceding_rows(window))) - coalesce_zero(
        F.sum(value).over(preceding_rows(window, num_rows))
    )


def trailing_count(value: Column, window: WindowSpec, num_rows: int) -> Column:
    """Count the non-null values in up to ``num_rows`` preceding rows."""
    return count(value).over(preceding_rows(window)) - count(value).over(
        preceding_rows(window, num_rows)
    )
