"""Each analysis equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pixellog.plans import jobs
from pixellog.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck
from tests.conftest import sf_dir

# Analysis job and the reference SQL file that states its result.
CASES = [
    (jobs.parse_placements, "parsed_placements"),
    (jobs.drop_header_lines, "non_header_lines"),
    (jobs.duplicate_lines, "duplicate_lines"),
    (jobs.late_lines, "late_lines"),
    (jobs.file_ingest_audit, "file_ingest_audit"),
    (jobs.users_ranked, "users_ranked"),
    (jobs.top_users_per_color, "top_users_per_color"),
    (jobs.user_favorite_color, "user_favorite_color"),
    (jobs.user_activity_span, "user_activity_span"),
    (jobs.user_hourly_counts, "user_hourly_counts"),
    (jobs.color_first_last_seen, "color_first_last_seen"),
    (jobs.dedup_color_counts, "dedup_color_counts"),
    (jobs.hourly_timeline_dense, "hourly_timeline_dense"),
    (jobs.hourly_distinct_users, "hourly_distinct_users"),
    (jobs.hourly_active_cells, "hourly_active_cells"),
    (jobs.hourly_color_counts, "hourly_color_counts"),
    (jobs.hourly_top_colors, "hourly_top_colors"),
    (jobs.hourly_new_users, "hourly_new_users"),
    (jobs.cell_counts, "cell_counts"),
    (jobs.cell_color_histogram, "cell_color_histogram"),
    (jobs.cell_distinct_colors, "cell_distinct_colors"),
    (jobs.cells_ranked, "cells_ranked"),
    (jobs.busiest_cell, "busiest_cell"),
    (jobs.off_canvas_cells, "off_canvas_cells"),
    (jobs.tile_activity, "tile_activity"),
    (jobs.dominant_color_cells, "dominant_colors"),
    (jobs.dominant_color_ties, "dominant_color_ties"),
    (jobs.heat_shades, "heat_shades"),
    (jobs.hourly_heat_shades, "hourly_heat_shades"),
    (jobs.canvas_state_at, "canvas_state"),
    (jobs.hourly_canvas_changes, "hourly_canvas_changes"),
    (jobs.palette_color_counts, "palette_color_counts"),
    (jobs.off_palette_colors, "off_palette_colors"),
    (jobs.report_count_ranges, "report_count_ranges"),
    (jobs.users_breaking_cooldown, "users_breaking_cooldown"),
    (jobs.cell_repaint_intervals, "cell_repaint_intervals"),
    (jobs.final_canvas_authors, "final_canvas_authors"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), duck(data_dir), reference_sql(sql))


def test_header_removal_without_broadcasts(spark, monkeypatch):
    # Force the shuffle-join path used when the heads table is too large.
    from pixellog.operators import lines as L

    monkeypatch.setattr(L, "broadcast_if_small", lambda side: side)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        data_dir = sf_dir("odd")
        con = duck(data_dir)
        plan = L.drop_header_lines(jobs.placement_lines(spark, data_dir))
        assert "BroadcastHashJoin" not in plan._jdf.queryExecution().executedPlan().toString()
        assert_same(plan, con, reference_sql("non_header_lines"))
        assert_same(jobs.file_ingest_audit(spark, data_dir), con, reference_sql("file_ingest_audit"))
        assert_same(jobs.duplicate_lines(spark, data_dir), con, reference_sql("duplicate_lines"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
