"""Spark's parser agrees with the reference SQL on generated, messy lines."""

from __future__ import annotations

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pixellog.operators import lines as L
from pixellog.plans.reference_sql import reference_sql
from tests.compare import normalize

# Made-up building blocks of log lines, valid and broken on purpose.
DATES = ["2026-06-13", "2026-02-29", "2026-02-28", "2026-13-01", "2026-6-13", "1999-12-31"]
TIMES = ["04:17:09", "23:59:59", "24:00:00", "00:00:00", "4:17:09", "12:60:00"]
FRACTIONS = ["", ".5", ".57", ".123", ".123456", ".1234567", "."]
ZONES = [" UTC", " GMT", " utc", " +0000", "Z", "", "  UTC"]
USERS = ["u", "", "Ab+/=", "x y", "é"]
COLORS = ["#E8452C", "#e8452c", "#12345", "#12345G", "nope", "", "#FFFFFF ", "#0A0B0C"]
NUMBERS = ["0", "7", "0007", "-3", "+4", " 8 ", "\t9", "12\r", "a", "", "2147483647", "2147483648", "1.5"]


@st.composite
def log_line(draw):
    ts = draw(st.sampled_from(DATES)) + " " + draw(st.sampled_from(TIMES))
    ts += draw(st.sampled_from(FRACTIONS)) + draw(st.sampled_from(ZONES))
    user = draw(st.sampled_from(USERS))
    color = draw(st.sampled_from(COLORS))
    x, y = draw(st.sampled_from(NUMBERS)), draw(st.sampled_from(NUMBERS))
    layout = draw(st.integers(0, 4))
    if layout == 0:
        coord = f'"{x},{y}"'
    elif layout == 1:
        coord = f"{x},{y}"
    elif layout == 2:
        coord = f'"{x},{y},{x},{y}"'
    elif layout == 3:
        coord = f'"{x}"'
    else:
        coord = f'"{x},{y}",retry'
    fields = [ts, user, color, coord]
    if draw(st.booleans()):
        fields = fields[: draw(st.integers(0, 3))]
    return ",".join(fields)


@settings(max_examples=6, deadline=None)
@given(st.lists(log_line(), min_size=1, max_size=120))
def test_parser_matches_reference_sql(spark, lines):
    rows = [("f.csv", 1, "timestamp,user_id,pixel_color,coordinate")]
    rows += [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name STRING, line_no LONG, line STRING")
    got = normalize(
        tuple(r) for r in L.parse_fields(L.drop_header_lines(df))
        .select("file_name", "line_no", "ts", "user_id", "color", "x", "y", "valid")
        .collect()
    )
    con = duckdb.connect()
    con.register("placement_lines", pd.DataFrame(rows, columns=["file_name", "line_no", "line"]))
    want = normalize(con.execute(reference_sql("parsed_placements")).fetchall())
    assert got == want
    reasons = normalize(
        tuple(r) for r in L.quarantine_invalid_lines(df).collect()
    )
    assert reasons == normalize(con.execute(reference_sql("quarantined_lines")).fetchall())
