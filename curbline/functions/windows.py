"""Window expressions."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def moving_sum(
    value: Column | str, window: WindowSpec, preceding: int, following: int
) -> Column:
    """Compute a moving sum over a range frame. ``window`` must be ordered by a single integer column.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes a single pass
    regardless of the frame width.
    """
    sum_through_frame, sum_before_frame = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (following, -preceding - 1)
    )
    return sum_through_frame - F.coalesce(sum_before_frame, F.lit(0))
