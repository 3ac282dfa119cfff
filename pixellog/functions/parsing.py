"""Column expressions that turn raw log text into typed placement fields.

A log line is ``TIME ZONE,USER,COLOR,"X,Y"``. Parsing removes every double
quote, splits on commas and reads the first five tokens by position; later
tokens (a rectangle's second corner, a trailing ``retry``) are ignored. Every
expression here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time token: date, time, an optional fraction of 1 to 6 digits, one space and
# the zone name UTC or GMT in upper case. Group 1 is the wall time.
TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r" (?:UTC|GMT)\z"
)
# Color token: '#' and six hex digits of either case.
COLOR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"
# Coordinate token: an optionally signed decimal integer; spaces, tabs and
# carriage returns around it are ignored. Group 1 is the number.
COORDINATE_PATTERN = r"^[ \t\r]*([+-]?[0-9]+)[ \t\r]*\z"

# Number of positional tokens a placement needs.
FIELD_COUNT = 5

# Why a line is not a valid placement, in the order the checks are applied.
REASON_FIELDS = "fields"
REASON_TIME = "time"
REASON_COLOR = "color"
REASON_COORDINATE = "coordinate"


def tokens(line: Column) -> Column:
    """The line without double quotes, split on every comma."""
    return F.split(F.translate(line, '"', ""), ",", -1)


def parse_time(token: Column) -> Column:
    """TIMESTAMP_NTZ wall time of a time token, or null when malformed.

    The zone is checked but never applied: the wall clock is kept as written,
    so results never depend on the session time zone.
    """
    # No match extracts an empty string, which the cast turns into null.
    return F.regexp_extract(token, TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_color(token: Column) -> Column:
    """The color token as written when it is ``#RRGGBB``, else null."""
    return F.when(token.rlike(COLOR_PATTERN), token)


def parse_coordinate(token: Column) -> Column:
    """INT value of a coordinate token, or null when malformed or out of range."""
    return F.regexp_extract(token, COORDINATE_PATTERN, 1).try_cast("int")


def hour_label(ts: Column) -> Column:
    """``YYYY-MM-DD HH`` of a TIMESTAMP_NTZ, read from its own wall clock.

    A cast to text and a prefix never shift the time, unlike formatting
    through a time zone.
    """
    return F.substring(ts.cast("string"), 1, 13)


# Microseconds in a second.
MICROS = 1_000_000


def micros(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ wall time since the start of 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
