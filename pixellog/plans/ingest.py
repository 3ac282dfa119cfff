"""Loading delivered log files exactly once, and keeping color totals current.

Both jobs survive a stop at any point. Each writes its data in one Spark job
whose commit is all-or-nothing, records in that same data which files it
covered, and only then registers the files. A restarted run recognizes files
whose data is already written, registers them and does not write them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.operators.counts import COUNT, count_by
from pixellog.operators.lines import (
    PLACEMENT_COLUMNS,
    drop_header_lines,
    parse_fields,
    valid_placements,
)
from pixellog.operators.registry import loaded_files_latest as latest_entries
from pixellog.operators.registry import registered_names
from pixellog.operators.sizing import broadcast_if_small
from pixellog.plans.common import output_dir
from pixellog.session import cut_lineage, scratch_path
from pixellog.sinks.files import SUCCESS_MARKER, hadoop_fs, ensure_input_exists, path_exists
from pixellog.sinks.reports import read_table, write_table
from pixellog.sources.tables import (
    LOADED_FILES,
    PLACEMENT_LINES,
    loaded_files,
    placement_lines,
    table_path,
)

REGISTRY_SCHEMA = "file_name STRING, loaded_at TIMESTAMP, line_count BIGINT"
LOAD_SCHEMA = (
    "file_name STRING, line_no BIGINT, ts TIMESTAMP_NTZ, user_id STRING, color STRING, "
    "x INT, y INT, line STRING, reason STRING, kind STRING"
)
KIND_PLACEMENT = "placement"
KIND_QUARANTINE = "quarantine"


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write was committed, in order of their names.

    Every write below gets a folder of its own. One that stopped, even in the
    middle of its commit, has no success marker, so none of its rows count.
    """
    if not path_exists(spark, path):
        return []
    fs, hpath = hadoop_fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = (status.getPath() for status in fs.listStatus(hpath) if status.isDirectory())
    return sorted(f.toString() for f in folders if fs.exists(marker(f, SUCCESS_MARKER)))


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(f"{path}/{uuid.uuid4().hex}")


def _read_finished(spark: SparkSession, path: str, schema: str) -> DataFrame:
    folders = finished_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read_finished(spark, path, REGISTRY_SCHEMA)


def start_registry(registry: DataFrame, path: str) -> None:
    """Start a registry at ``path`` from an existing table; an existing one stays."""
    if not finished_folders(registry.sparkSession, path):
        _append(registry.select("file_name", "loaded_at", "line_count"), path)


def register_files(files: DataFrame, registry_path: str) -> None:
    """Append ``(file_name, line_count)`` rows, stamped with the load time."""
    stamped = files.select(
        "file_name", F.current_timestamp().alias("loaded_at"), F.col("line_count").cast("long")
    )
    _append(stamped, registry_path)


def placements_table(spark: SparkSession, load_path: str) -> DataFrame:
    """The typed placements of a load table."""
    loaded = _read_finished(spark, load_path, LOAD_SCHEMA)
    return loaded.where(F.col("kind") == KIND_PLACEMENT).select(*PLACEMENT_COLUMNS)


def quarantine_table(spark: SparkSession, load_path: str) -> DataFrame:
    """The quarantined lines of a load table, with file and line number."""
    loaded = _read_finished(spark, load_path, LOAD_SCHEMA)
    return loaded.where(F.col("kind") == KIND_QUARANTINE).select(
        "file_name", "line_no", "line", "reason"
    )


def load_lines(lines: DataFrame, registry_path: str, load_path: str) -> DataFrame:
    """Load the files of ``lines`` that the registry does not name yet.

    Valid lines are appended to the load table as placements, invalid ones
    as quarantine rows (with file and line number); then every newly loaded
    file is registered with its load time and line count. Returns the
    placements of the files this call loaded or finished loading.
    """
    spark = lines.sparkSession
    delivered = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    registry = read_registry(spark, registry_path)
    # Materialized now: the registry and the load table change below.
    candidates = cut_lineage(
        delivered.join(registered_names(registry), "file_name", "left_anti")
    )
    candidates = broadcast_if_small(candidates)
    written = (
        _read_finished(spark, load_path, LOAD_SCHEMA)
        .select("file_name")
        .join(candidates.select("file_name"), "file_name", "left_semi")
        .distinct()
    )
    to_write = candidates.join(written, "file_name", "left_anti").select("file_name")
    parsed = parse_fields(drop_header_lines(lines.join(to_write, "file_name", "left_semi")))
    rows = parsed.select(
        *PLACEMENT_COLUMNS,
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "reason",
        F.when(F.col("valid"), F.lit(KIND_PLACEMENT)).otherwise(F.lit(KIND_QUARANTINE)).alias("kind"),
    )
    _append(rows, load_path)
    register_files(candidates, registry_path)
    return placements_table(spark, load_path).join(
        candidates.select("file_name"), "file_name", "left_semi"
    )


def ingest_new_log_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load unregistered delivered files of ``data_dir`` into a placements table.

    The registry starts as a copy of the folder's ``loaded_files`` table
    (inputs are never modified). Returns the placements loaded by this run:
    one row per valid line of every unregistered file.
    """
    ensure_input_exists(spark, table_path(data_dir, PLACEMENT_LINES))
    base = scratch_path(spark, "ingest") if out_dir is None else f"{output_dir(spark, out_dir)}/ingest"
    registry_path = f"{base}/registry"
    start_registry(loaded_files(spark, data_dir), registry_path)
    return load_lines(placement_lines(spark, data_dir), registry_path, f"{base}/loaded")


# Color totals ----------------------------------------------------------------

TOTALS_SCHEMA = "kind STRING, key STRING, modification_count BIGINT"


def _versions(spark: SparkSession, store: str) -> list[str]:
    """Folder names of the finished versions of a totals store, oldest first."""
    if not path_exists(spark, store):
        return []
    fs, hpath = hadoop_fs(spark, store)
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                found.append((int(name[2:].split(".")[0]), name))
    return [name for _, name in sorted(found)]


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current color totals ``color, modification_count`` of a store."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], "color STRING, modification_count BIGINT")
    latest = spark.read.schema(TOTALS_SCHEMA).parquet(f"{store}/{versions[-1]}")
    return latest.where(F.col("kind") == "total").select(F.col("key").alias("color"), COUNT)


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """Every file whose counts any finished version has merged."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], "file_name STRING")
    paths = [f"{store}/{v}" for v in versions]
    return (
        spark.read.schema(TOTALS_SCHEMA)
        .parquet(*paths)
        .where(F.col("kind") == "file")
        .select(F.col("key").alias("file_name"))
    )


def _write_version(spark, store, totals: DataFrame, files: DataFrame) -> None:
    versions = _versions(spark, store)
    version = (int(versions[-1][2:].split(".")[0]) + 1) if versions else 0
    rows = totals.select(F.lit("total").alias("kind"), F.col("color").alias("key"), COUNT).unionByName(
        files.select(
            F.lit("file").alias("kind"),
            F.col("file_name").alias("key"),
            F.lit(None).cast("long").alias(COUNT),
        )
    )
    # A unique folder per attempt: an attempt that stopped before its commit
    # has no success marker and is never read.
    rows.write.mode("errorifexists").parquet(f"{store}/v={version}.{uuid.uuid4().hex}")


def upsert_color_counts(lines: DataFrame, registry_path: str, store: str) -> DataFrame:
    """Merge the color counts of unregistered delivered files into the store.

    A new store starts from the counts of the delivered files that are
    already registered. Each run adds the counts of delivered files that are
    neither registered nor merged, writing a new store version that lists
    the merged files, and then registers them. Returns the totals.
    """
    spark = lines.sparkSession
    registry = read_registry(spark, registry_path)
    delivered = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    if not _versions(spark, store):
        registered = delivered.join(registered_names(registry), "file_name", "left_semi")
        start = count_by(
            valid_placements(lines.join(registered.select("file_name"), "file_name", "left_semi")),
            "color",
        )
        _write_version(spark, store, start, registered.select("file_name"))
    merged = merged_files(spark, store)
    new = (
        delivered.join(registered_names(registry), "file_name", "left_anti")
        .join(merged, "file_name", "left_anti")
    )
    # Materialized now: the store and the registry change below.
    new = broadcast_if_small(cut_lineage(new))
    if new.limit(1).count():
        added = count_by(
            valid_placements(lines.join(new.select("file_name"), "file_name", "left_semi")), "color"
        )
        current = stored_totals(spark, store)
        totals = current.join(added.withColumnRenamed(COUNT, "_added"), "color", "full").select(
            "color",
            (F.coalesce(F.col(COUNT), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
            .cast("long")
            .alias(COUNT),
        )
        _write_version(spark, store, totals, new.select("file_name"))
    # Register every merged file the registry does not name yet, including
    # files merged by an earlier run that stopped before registering.
    pending = (
        delivered.join(merged_files(spark, store), "file_name", "left_semi")
        .join(registered_names(read_registry(spark, registry_path)), "file_name", "left_anti")
    )
    register_files(pending, registry_path)
    return stored_totals(spark, store)


def incremental_count_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Color totals after merging every unregistered delivered file once.

    The registry starts as a copy of the folder's ``loaded_files`` table.
    """
    ensure_input_exists(spark, table_path(data_dir, PLACEMENT_LINES))
    base = scratch_path(spark, "upsert") if out_dir is None else f"{output_dir(spark, out_dir)}/upsert"
    registry_path = f"{base}/registry"
    start_registry(loaded_files(spark, data_dir), registry_path)
    return upsert_color_counts(placement_lines(spark, data_dir), registry_path, f"{base}/totals")


def loaded_files_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The registry collapsed to one current row per file name.

    The collapsed registry is written as a new table ``loaded-files-latest``
    under the output folder and read back.
    """
    ensure_input_exists(spark, table_path(data_dir, LOADED_FILES))
    path = f"{output_dir(spark, out_dir)}/loaded-files-latest"
    write_table(latest_entries(loaded_files(spark, data_dir)), path)
    return read_table(spark, path)
