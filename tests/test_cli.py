"""The command line imports raw log files and runs jobs on them."""

from __future__ import annotations

import os

from pixellog.__main__ import available_jobs, main
from pixellog.plans.reference_sql import reference_sql
from pixellog.sources.tables import placement_lines
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "import-logs" in listed and "refresh_all_outputs" in listed
    assert {"color_report", "heatmap_image", "ingest_new_log_files"} <= set(available_jobs())


def test_import_then_refresh(spark, out_dir, capsys):
    source = sf_dir("sf0.001")
    folder = f"{out_dir}/logs"
    os.makedirs(folder)
    rows = placement_lines(spark, source).orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    data_dir = f"{out_dir}/data"
    assert main(["import-logs", folder, data_dir]) == 0
    assert main(["refresh_all_outputs", data_dir, f"{out_dir}/out", "--show", "5"]) == 0
    assert "modification-count-by-color" in capsys.readouterr().out
    colors = spark.read.text(f"{out_dir}/out/modification-count-by-color")
    got = spark.createDataFrame(
        [tuple(r["value"].rsplit(",", 1)) for r in colors.collect()], "color STRING, n STRING"
    ).selectExpr("color", "CAST(n AS BIGINT) AS modification_count")
    # The imported lines lose only carriage returns at line ends, which the
    # parser ignores, so the counts equal those of the source table.
    assert_same(got, duck(source), reference_sql("color_counts"))
