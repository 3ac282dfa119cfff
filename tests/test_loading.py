"""Reading log folders, loading files exactly once, streams and report round trips."""

from __future__ import annotations

import os

import pytest

from pixellog.plans import images, ingest, raw_log, reports
from pixellog.plans.reference_sql import reference_sql
from pixellog.sources import log_files
from pixellog.sources.log_files import read_log_lines
from pixellog.sources.tables import loaded_files, placement_lines
from pixellog.streaming import live
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import sf_dir


def _write_files(folder: str, files: dict[str, list[str]], ending: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + ending for line in lines))


def _land(spark, data_dir: str, folder: str, names=None) -> list[str]:
    """Write the files of a data folder's log into ``folder``, one text file each."""
    rows = placement_lines(spark, data_dir).orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r["line"])
    chosen = {n: files[n] for n in (sorted(files) if names is None else names)}
    _write_files(folder, chosen)
    return sorted(files)


def test_read_log_lines_numbers_lines_across_splits(spark, out_dir):
    # Made-up files: blank lines, a long junk line, CRLF endings and a file
    # without a trailing line break.
    files = {
        "a.csv": ["h1", "first", "", "x" * 300, "last"],
        "b.csv": [f"line {i}" for i in range(200)],
        "c.csv": ["only"],
    }
    folder = f"{out_dir}/logs"
    _write_files(folder, {k: v for k, v in files.items() if k != "b.csv"})
    _write_files(folder, {"b.csv": files["b.csv"]}, ending="\r\n")
    with open(f"{folder}/c.csv", "w") as f:
        f.write("only")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        got = read_log_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert rows == want


def test_read_log_lines_of_a_test_log(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    folder = f"{out_dir}/landing"
    _land(spark, data_dir, folder)
    assert_same(read_log_lines(spark, folder), duck(data_dir), reference_sql("log_lines_read_back"))


def test_missing_input_is_an_error(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        read_log_lines(spark, f"{out_dir}/nothing-here")
    with pytest.raises(FileNotFoundError):
        reports.refresh_all_outputs(spark, f"{out_dir}/nothing-here", out_dir)
    assert not os.path.exists(f"{out_dir}/modification-count-by-color")


def test_ingest_loads_each_file_once(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    first = ingest.ingest_new_log_files(spark, data_dir, out_dir)
    assert_same(first, con, reference_sql("unregistered_placements"))
    base = f"{out_dir}/ingest"
    lines = placement_lines(spark, data_dir)
    total = ingest.placements_table(spark, f"{base}/loaded").count()
    # A second run loads nothing.
    assert ingest.load_lines(lines, f"{base}/registry", f"{base}/loaded").count() == 0
    assert ingest.placements_table(spark, f"{base}/loaded").count() == total
    # A run restarted after the data was written but before registration
    # registers the files without writing them again.
    fresh = f"{out_dir}/registry-before-stop"
    ingest.start_registry(loaded_files(spark, data_dir), fresh)
    ingest.load_lines(lines, fresh, f"{base}/loaded")
    assert ingest.placements_table(spark, f"{base}/loaded").count() == total
    registered = {r["file_name"] for r in ingest.read_registry(spark, fresh).collect()}
    assert {r["file_name"] for r in lines.select("file_name").distinct().collect()} <= registered
    # Invalid lines sit in the quarantine with file and line number.
    quarantined = ingest.quarantine_table(spark, f"{base}/loaded")
    want = con.execute(
        f"SELECT count(*) FROM ({reference_sql('quarantined_lines')}) "
        "WHERE file_name NOT IN (SELECT file_name FROM loaded_files)"
    ).fetchall()[0][0]
    assert quarantined.count() == want


def test_upsert_counts_each_file_once(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    totals = ingest.incremental_count_upsert(spark, data_dir, out_dir)
    assert_same(totals, con, reference_sql("color_counts"))
    base = f"{out_dir}/upsert"
    lines = placement_lines(spark, data_dir)
    versions = ingest._versions(spark, f"{base}/totals")
    again = ingest.upsert_color_counts(lines, f"{base}/registry", f"{base}/totals")
    assert_same(again, con, reference_sql("color_counts"))
    assert ingest._versions(spark, f"{base}/totals") == versions
    fresh = f"{out_dir}/registry-before-stop"
    ingest.start_registry(loaded_files(spark, data_dir), fresh)
    restarted = ingest.upsert_color_counts(lines, fresh, f"{base}/totals")
    assert_same(restarted, con, reference_sql("color_counts"))


def test_loaded_files_latest(spark, out_dir):
    for folder in ("sf0.001", "odd"):
        data_dir = sf_dir(folder)
        assert_same(
            ingest.loaded_files_latest(spark, data_dir, f"{out_dir}/{folder}"),
            duck(data_dir),
            reference_sql("loaded_files_latest"),
        )


def test_streams_resume_after_a_stop(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    landing = f"{out_dir}/landing"
    names = _land(spark, data_dir, landing, names=[])
    # The last file lands first and the streams run and stop; then the other
    # files land and the streams resume from their checkpoints.
    _land(spark, data_dir, landing, names=names[-1:])
    live.stream_color_counts(spark, landing, f"{out_dir}/colors", files_per_batch=1)
    live.stream_canvas_state(spark, landing, f"{out_dir}/canvas", files_per_batch=1)
    _land(spark, data_dir, landing, names=names[:-1])
    colors = live.stream_color_counts(spark, landing, f"{out_dir}/colors", files_per_batch=1)
    canvas = live.stream_canvas_state(spark, landing, f"{out_dir}/canvas", files_per_batch=1)
    assert_same(colors, con, reference_sql("color_counts"))
    assert_same(canvas, con, reference_sql("canvas_state"))
    # Nothing new: the tables stay the same.
    again = live.stream_color_counts(spark, landing, f"{out_dir}/colors", files_per_batch=1)
    assert spark_rows(again) == spark_rows(colors)


def test_stream_ingest_and_counts(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    landing = f"{out_dir}/landing"
    _land(spark, data_dir, landing)
    loaded = live.stream_ingest_files(spark, landing, f"{out_dir}/ingest", files_per_batch=2)
    assert_same(loaded, con, reference_sql("all_placements"))
    assert_same(live.loaded_quarantine(spark, f"{out_dir}/ingest"), con, reference_sql("quarantined_lines"))
    assert_same(
        live.stream_hourly_counts(spark, landing, f"{out_dir}/hours"), con, reference_sql("hourly_counts")
    )
    assert_same(
        live.stream_user_counts(spark, landing, f"{out_dir}/users"), con, reference_sql("user_counts")
    )
    assert_same(live.stream_cell_heat(spark, landing, f"{out_dir}/heat"), con, reference_sql("heat_shades"))
    closed = live.stream_hourly_counts_watermarked(spark, landing, f"{out_dir}/closed")
    exact = dict(con.execute(reference_sql("hourly_counts")).fetchall())
    # All files came in one batch, so no line was late; only the last hours are open.
    assert {r["hour"]: r["modification_count"] for r in closed.collect()} == exact
    still_open = sorted(r["hour"] for r in closed.collect() if not r["closed"])
    assert still_open == sorted(exact)[-len(still_open):] and 1 <= len(still_open) <= 3


def test_closed_hours_take_no_more_lines(spark, out_dir):
    # Made-up lines: the second file brings one for a closed hour and one for an open hour.
    def line(time: str) -> str:
        return f'2026-06-12 {time} UTC,u,#E8452C,"1,1"'

    landing = f"{out_dir}/landing"
    _write_files(landing, {"a.csv": ["head", line("00:10:00"), line("03:00:00")]})
    live.stream_hourly_counts_watermarked(spark, landing, f"{out_dir}/out")
    _write_files(landing, {"b.csv": ["head", line("00:20:00"), line("01:30:00")]})
    rows = live.stream_hourly_counts_watermarked(spark, landing, f"{out_dir}/out").collect()
    assert sorted((r["hour"][-2:], r["modification_count"], r["closed"]) for r in rows) == [
        ("00", 1, True), ("01", 1, False), ("03", 1, False),
    ]


def test_streams_read_a_file_in_several_splits(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    _land(spark, data_dir, f"{out_dir}/landing")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        loaded = live.stream_ingest_files(spark, f"{out_dir}/landing", f"{out_dir}/ingest")
        assert_same(loaded, duck(data_dir), reference_sql("all_placements"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_published_reports_read_back(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    published = reports.publish_csv_reports(spark, data_dir, out_dir)
    assert_same(published, con, reference_sql("published_reports"))
    color = reports.read_report(spark, f"{out_dir}/{reports.CSV_FOLDERS['color']}", "color")
    assert_same(color, con, reference_sql("color_counts"))
    header = spark.read.text(f"{out_dir}/{reports.CSV_FOLDERS['hour']}").first()["value"]
    assert header == "Hour,ModificationCount"
    raw = [r["value"] for r in spark.read.text(f"{out_dir}/{reports.CSV_FOLDERS['color']}").collect()]
    assert raw[0] == "Color,ModificationCount" and len(raw) > 1
    # Publishing again replaces the files: readers find the new rows only.
    reports.publish_csv_reports(spark, sf_dir("odd"), out_dir)
    color = reports.read_report(spark, f"{out_dir}/{reports.CSV_FOLDERS['color']}", "color")
    assert_same(color, duck(sf_dir("odd")), reference_sql("color_counts"))
    assert [n for n in os.listdir(f"{out_dir}/{reports.CSV_FOLDERS['color']}") if n[0] != "."] == ["part-00000"]


def test_refresh_all_outputs_equals_separate_jobs(spark, out_dir):
    from pixellog.functions import png
    from pixellog.plans import images, jobs
    from pixellog.sinks.files import read_bytes

    data_dir = sf_dir("sf0.001")
    together = f"{out_dir}/together"
    apart = f"{out_dir}/apart"
    counts = {r["output"]: r["rows"] for r in reports.refresh_all_outputs(spark, data_dir, together).collect()}
    jobs.color_report(spark, data_dir, apart)
    jobs.hourly_report(spark, data_dir, apart)
    jobs.top_users_report(spark, data_dir, apart)
    images.heatmap_image(spark, data_dir, apart)
    images.dominant_color_image(spark, data_dir, apart)
    for name in (jobs.COLOR_REPORT, jobs.HOUR_REPORT, jobs.USER_REPORT):
        a = [r["value"] for r in spark.read.text(f"{together}/{name}").collect()]
        b = [r["value"] for r in spark.read.text(f"{apart}/{name}").collect()]
        assert a == b and len(a) == counts[name]
    for name in (images.HEATMAP_PNG, images.DOMINANT_PNG):
        a = png.decode_png(read_bytes(f"{together}/{name}"))
        b = png.decode_png(read_bytes(f"{apart}/{name}"))
        assert (a == b).all()
    first_color = spark.read.text(f"{together}/{jobs.COLOR_REPORT}").first()["value"]
    assert first_color.split(",")[0].startswith("#")
    # A folder that Spark did not write is never replaced.
    os.makedirs(f"{out_dir}/foreign/{jobs.COLOR_REPORT}")
    with open(f"{out_dir}/foreign/{jobs.COLOR_REPORT}/keep.txt", "w") as f:
        f.write("not a report")
    with pytest.raises(FileExistsError):
        jobs.color_report(spark, data_dir, f"{out_dir}/foreign")
    assert os.path.exists(f"{out_dir}/foreign/{jobs.COLOR_REPORT}/keep.txt")


def test_live_table_compaction(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    con = duck(data_dir)
    landing = f"{out_dir}/landing"
    names = _land(spark, data_dir, landing, names=[])
    _land(spark, data_dir, landing, names=names[:1])
    out = f"{out_dir}/colors"
    live.stream_color_counts(spark, landing, out, files_per_batch=1)
    schema = "color STRING, modification_count BIGINT"
    before = spark_rows(live.read_live_table(spark, f"{out}/table", ["color"], schema))
    assert live.compact_live_table(spark, f"{out}/table", ["color"], schema) is not None
    assert live.compact_live_table(spark, f"{out}/table", ["color"], schema) is None
    after = spark_rows(live.read_live_table(spark, f"{out}/table", ["color"], schema))
    assert after == before
    _land(spark, data_dir, landing, names=names[1:])
    final = live.stream_color_counts(spark, landing, out, files_per_batch=1)
    assert_same(final, con, reference_sql("color_counts"))
    live.compact_live_table(spark, f"{out}/table", ["color"], schema)
    compacted = live.read_live_table(spark, f"{out}/table", ["color"], schema)
    assert_same(compacted, con, reference_sql("color_counts"))


def test_second_run_of_the_jobs_changes_nothing(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    first = ingest.ingest_new_log_files(spark, data_dir, out_dir).count()
    assert first > 0
    assert ingest.ingest_new_log_files(spark, data_dir, out_dir).count() == 0
    assert ingest.placements_table(spark, f"{out_dir}/ingest/loaded").count() == first
    totals = sorted(map(tuple, ingest.incremental_count_upsert(spark, data_dir, out_dir).collect()))
    assert sorted(map(tuple, ingest.incremental_count_upsert(spark, data_dir, out_dir).collect())) == totals


def test_load_that_stopped_in_its_commit_is_done_again(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    whole = ingest.ingest_new_log_files(spark, data_dir, f"{out_dir}/whole").count()
    # Half of an unfinished load: some rows of one file, no success marker.
    base = f"{out_dir}/stopped/ingest"
    part = ingest.placements_table(spark, f"{out_dir}/whole/ingest/loaded").limit(whole // 2)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(f"{base}/loaded/unfinished")
    assert ingest.ingest_new_log_files(spark, data_dir, f"{out_dir}/stopped").count() == whole
    assert ingest.placements_table(spark, f"{base}/loaded").count() == whole


def test_a_later_delivery_is_added_to_the_loaded_files(spark, out_dir):
    data_dir = sf_dir("sf0.001")
    lines = placement_lines(spark, data_dir)
    first = lines.agg({"file_name": "min"}).first()[0]
    registry, loaded = f"{out_dir}/registry", f"{out_dir}/loaded"
    ingest.start_registry(loaded_files(spark, data_dir).limit(0), registry)
    ingest.load_lines(lines.where(lines.file_name == first), registry, loaded)
    ingest.load_lines(lines, registry, loaded)
    assert_same(ingest.placements_table(spark, loaded), duck(data_dir), reference_sql("all_placements"))


@pytest.fixture()
def split_size(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


def test_lines_survive_other_splits_when_read(spark, out_dir, split_size, monkeypatch):
    _write_files(f"{out_dir}/logs", {"a.csv": [f"line {i}" for i in range(1, 2001)]})
    split_size(5000)
    lines = read_log_lines(spark, f"{out_dir}/logs")
    monkeypatch.setattr(log_files, "FEW_PARTITIONS", 0)
    unstored = read_log_lines(spark, f"{out_dir}/logs")
    split_size(300)
    assert sorted(tuple(row) for row in lines.collect()) == sorted(("a.csv", i, f"line {i}") for i in range(1, 2001))
    with pytest.raises(Exception, match="split differently"):
        unstored.collect()


def test_names_with_pattern_signs(spark, out_dir):
    line = '2026-06-12 13:00:00 UTC,u,#E8452C,"1,1"'
    names = ["log[1].csv", "log1.csv", "a+b %20{x}*?.csv"]
    _write_files(f"{out_dir}/logs", {name: ["head", line] for name in names})
    assert sorted({row["file_name"] for row in read_log_lines(spark, f"{out_dir}/logs").collect()}) == sorted(names)
    counts = live.stream_color_counts(spark, f"{out_dir}/logs", f"{out_dir}/live")
    assert [tuple(row) for row in counts.collect()] == [("#E8452C", 3)]


def test_import_adds_each_file_once(spark, out_dir, monkeypatch):
    monkeypatch.setattr(raw_log, "FILES_PER_LOAD", 2)
    folder, data_dir = f"{out_dir}/logs", f"{out_dir}/data"
    with pytest.raises(FileNotFoundError):
        raw_log.import_raw_log_files(spark, folder, data_dir)
    files = {"a.csv": ["head", "1"], "a.csv.bak": ["head", ""], "A.csv": ["x", "x"]}

    def run() -> list[tuple]:
        return sorted(tuple(row) for row in raw_log.import_raw_log_files(spark, folder, data_dir).collect())

    def rows(names, added) -> list[tuple]:
        return [(name, i, line, added) for name in names for i, line in enumerate(files[name], 1)]

    _write_files(folder, files)
    assert run() == sorted(rows(files, True))
    assert run() == sorted(rows(files, False))
    files["b.csv"] = ["new"]
    # A stored file stays as it was, whatever is delivered under its name later.
    _write_files(folder, {"b.csv": ["new"], "a.csv": ["changed"]})
    assert run() == sorted(rows(["a.csv", "a.csv.bak", "A.csv"], False) + rows(["b.csv"], True))
    assert placement_lines(spark, data_dir).count() == 7


def test_import_leaves_other_tables_alone(spark, out_dir):
    _write_files(f"{out_dir}/logs", {"a.csv": ["head"]})
    rows = spark.createDataFrame([("z.csv", 1, "x")], "file_name string, line_no long, line string")
    rows.write.parquet(f"{out_dir}/data/placement_lines.parquet")
    with pytest.raises(FileExistsError):
        raw_log.add_lines(rows, f"{out_dir}/data")
    assert placement_lines(spark, f"{out_dir}/data").count() == 1


def test_analyze_one_file(spark, out_dir):
    # Made-up log whose first line is data, so that it and its repeats are headers.
    line = '2026-06-12 13:00:00 UTC,{},{},"{},1"'
    lines = [line.format("u", "#AAAAAA", 1)] * 2 + [line.format("v", "#BBBBBB", n) for n in range(3)] + [line.format("u", "#CCCCCC", 0), "bad"]
    _write_files(f"{out_dir}/logs", {"log.csv": lines})
    with pytest.raises(FileNotFoundError):
        reports.analyze_raw_log_file(spark, f"{out_dir}/logs/none.csv", f"{out_dir}/out")
    assert not os.path.exists(f"{out_dir}/out")
    for _ in range(2):
        got = [tuple(row) for row in reports.analyze_raw_log_file(spark, f"{out_dir}/logs/log.csv", f"{out_dir}/out").collect()]
    color, hour, user = sorted({row[0] for row in got})
    assert sorted(got) == [
        (color, 1, "#BBBBBB", 3), (color, 2, "#CCCCCC", 1), (hour, 1, "2026-06-12 13", 4), (user, 1, "v", 3), (user, 2, "u", 1)
    ]
    with open(f"{out_dir}/out/{user}/part-00000") as report:
        assert report.read() == "v,3\nu,1\n"
    assert {name for name in os.listdir(f"{out_dir}/out") if name.endswith(".png")} == {images.HEATMAP_PNG, images.DOMINANT_PNG}
