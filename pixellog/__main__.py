"""Command line: run a job over a data folder, or import or analyze raw log files.

    python -m pixellog import-logs LOG_FOLDER DATA_DIR
    python -m pixellog analyze-log LOG_FILE OUT_DIR
    python -m pixellog JOB DATA_DIR [OUT_DIR] [--show N]
    python -m pixellog --list

``import-logs`` adds those delivered CSV log files of a folder that the
``placement_lines`` table of ``DATA_DIR`` lacks. ``analyze-log`` writes the three
reports and the two images of one log file under ``OUT_DIR``. ``JOB`` is any job of
:mod:`pixellog.plans` (for example ``refresh_all_outputs``, which writes the
three reports and the two images under ``OUT_DIR``). The Spark session
comes from the environment: master, checkpoint folder and other settings are
taken as configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pixellog.plans import images, ingest, jobs, reports
from pixellog.plans.raw_log import import_raw_log_files


# Jobs that read raw log files instead of a data folder.
RAW_JOBS = {"import-logs": import_raw_log_files, "analyze-log": reports.analyze_raw_log_file}


def available_jobs() -> dict:
    """Every public job function taking ``(spark, data_dir, ...)``."""
    found = {}
    for module in (jobs, images, reports, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pixellog", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, import-logs or analyze-log")
    parser.add_argument("paths", nargs="*", help="DATA_DIR [OUT_DIR], LOG_FOLDER DATA_DIR, or LOG_FILE OUT_DIR")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join([*RAW_JOBS, *sorted(table)]))
        return 0
    spark = SparkSession.builder.appName(f"pixellog {args.job}").getOrCreate()
    if args.job in RAW_JOBS:
        if len(args.paths) != 2:
            parser.error(f"{args.job} needs two paths")
        result = RAW_JOBS[args.job](spark, *args.paths)
        if args.job == "import-logs":
            print(f"{result.where('added').count()} lines imported")
        else:
            result.show(args.show, truncate=False)
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see --list")
    fn = table[args.job]
    if not args.paths:
        parser.error("DATA_DIR is required")
    call = [spark, args.paths[0]]
    if len(args.paths) > 1:
        if "out_dir" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} writes no files; it takes only DATA_DIR")
        call.append(args.paths[1])
    result = fn(*call)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
