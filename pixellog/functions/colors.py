"""Color expressions: channels of a hex code and an order-preserving color code.

Tie-breaks such as "the smallest color string wins" would need a string
minimum, which Spark evaluates with a sort-based aggregate. A validated color
is ``#`` plus six characters out of 22 hex digits, so it maps to an integer
below 22**6 whose order is the code-point order of the text. Aggregates over
that integer stay in hash aggregation, and the text is rebuilt afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 hex digit characters of either case, in code-point order.
HEX_DIGITS = "0123456789ABCDEFabcdef"
BASE = len(HEX_DIGITS)
# Number of distinct color codes; every code is below this.
CODE_LIMIT = BASE**6
# Bits that hold a color code inside a packed ranking key.
CODE_BITS = 27


def channel(color: Column, index: int) -> Column:
    """Channel ``index`` (0 red, 1 green, 2 blue) of ``#RRGGBB`` as 0 to 255."""
    return F.conv(F.substring(color, 2 + 2 * index, 2), 16, 10).cast("int")


def with_rgb(color: Column) -> list[Column]:
    """The three channel columns ``r``, ``g``, ``b`` of a color."""
    return [channel(color, i).alias(name) for i, name in enumerate("rgb")]


def color_code(color: Column) -> Column:
    """Order-preserving integer code of a validated ``#RRGGBB`` color.

    For two validated colors, ``a < b`` by code point exactly when
    ``color_code(a) < color_code(b)``.
    """
    digits = [
        (F.instr(F.lit(HEX_DIGITS), F.substring(color, 2 + i, 1)) - 1).cast("long")
        for i in range(6)
    ]
    code = F.lit(0).cast("long")
    for d in digits:
        code = code * BASE + d
    return code


def code_to_color(code: Column) -> Column:
    """Rebuild the exact color text from :func:`color_code`."""
    parts = [F.lit("#")]
    for i in range(6):
        power = BASE ** (5 - i)
        index = (F.floor(code / power) % BASE).cast("int") + 1
        parts.append(F.substring(F.lit(HEX_DIGITS), index, 1))
    return F.concat(*parts)


def code_scale() -> Column:
    """What a packed ranking key multiplies its first part by."""
    return F.lit(1 << CODE_BITS).cast("decimal(38,0)")


def pack_count_and_color(count: Column, color: Column) -> Column:
    """A decimal whose maximum is the largest count, ties to the smallest color."""
    return count.cast("decimal(38,0)") * code_scale() + (F.lit(CODE_LIMIT - 1) - color_code(color))


def unpack_count(key: Column) -> Column:
    return ((key - F.pmod(key, code_scale())) / code_scale()).cast("long")


def unpack_color(key: Column) -> Column:
    return code_to_color(F.lit(CODE_LIMIT - 1) - F.pmod(key, code_scale()).cast("long"))
