"""Log-scaled heat shade of a cell relative to the busiest cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added before truncation so that shades that are whole numbers in exact
# arithmetic (such as 85) do not drop a level through rounding error.
SHADE_EPSILON = 1e-9


def heat_shade(count: Column, max_count: Column) -> Column:
    """``floor((1 - ln(1 + n) / ln(1 + max)) * 255 + 1e-9)`` as INT.

    The busiest cell gets 0 and a single placement on a busy canvas gets
    close to 255. A larger count never gets a larger shade.
    """
    intensity = F.log1p(count.cast("double")) / F.log1p(max_count.cast("double"))
    return F.floor((F.lit(1.0) - intensity) * 255 + SHADE_EPSILON).cast("int")
