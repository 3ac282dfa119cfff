"""Structured Streaming over delivered log files landing in a folder.

Delivered files land whole in a watched folder. The stream hands out the names
of new files, once each (the file source records them in the checkpoint). Every
micro-batch reads its files in splits, exactly like the batch jobs, so a file
may have any size.

A micro-batch writes what its own lines add up to, under its batch id; the live
table merges all batches: counts are summed, latest values are maxima. A batch
that is replayed after a failure writes the same rows under the same id, and
one finished attempt of each batch counts. No line is ever dropped for arriving
late, except in the watermarked hourly counts, whose purpose is to close hours.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.functions.parsing import hour_label
from pixellog.functions.shading import heat_shade
from pixellog.operators.canvas import latest_color, latest_key
from pixellog.operators.counts import COUNT, on_canvas, with_global_max
from pixellog.operators.lines import PLACEMENT_COLUMNS, drop_header_lines, parse_fields
from pixellog.plans.ingest import KIND_PLACEMENT, KIND_QUARANTINE, LOAD_SCHEMA
from pixellog.sinks.files import SUCCESS_MARKER, hadoop_fs, path_exists
from pixellog.sources.log_files import log_files, read_log_lines

# Allowed lateness before an hour is closed by the watermarked counts.
HOUR_LATENESS = "2 hours"
# Files of one batch unless a job says otherwise; their names pass through the driver.
FILES_PER_BATCH = 10_000
HOUR_SCHEMA = f"hour STRING, {COUNT} BIGINT, latest TIMESTAMP_NTZ"


def each_batch(
    spark: SparkSession,
    landing: str,
    out: str,
    build: Callable[[DataFrame, int], DataFrame],
    files_per_batch: int | None = None,
) -> None:
    """Write ``build(parsed lines, batch id)`` for every batch of newly landed files.

    Runs over everything that has landed, then stops. A later run resumes after
    the last committed batch. Parsed lines are non-header lines with typed
    fields, ``valid`` and ``reason``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)

    def run(batch: DataFrame, batch_id: int) -> None:
        # Spark may list a file several times if names in the batch hold signs of a pattern.
        paths = [row["path"] for row in batch.distinct().collect()]
        if paths:
            parsed = parse_fields(drop_header_lines(read_log_lines(spark, paths)))
            folder = f"{out}/table/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
            build(parsed, batch_id).write.parquet(folder)

    stream = log_files(reader, landing).writeStream.foreachBatch(run)
    query = stream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


# Live tables -----------------------------------------------------------------


def _finished_attempts(spark: SparkSession, sink: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """One finished folder for each batch id above ``after`` and below ``before``."""
    if not path_exists(spark, sink):
        return {}
    fs, root = hadoop_fs(spark, sink)
    jvm = spark.sparkContext._jvm
    done = {}
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not batch.isDirectory() or not name.startswith("batch_id="):
            continue
        batch_id = int(name.split("=", 1)[1])
        if batch_id <= after or (before is not None and batch_id >= before):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            marker = jvm.org.apache.hadoop.fs.Path(attempt.getPath(), SUCCESS_MARKER)
            if attempt.isDirectory() and fs.exists(marker):
                done[batch_id] = attempt.getPath().toString()
                break
    return done


def _latest_snapshot(spark: SparkSession, sink: str, before: int | None = None) -> tuple[int, str | None]:
    """Batch id covered by the newest finished snapshot, and its folder."""
    root = f"{sink}/snapshots"
    if not path_exists(spark, root):
        return -1, None
    fs, hroot = hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    best = (-1, None)
    for snap in fs.listStatus(hroot):
        name = snap.getPath().getName()
        if not snap.isDirectory() or not name.startswith("upto="):
            continue
        upto = int(name[len("upto="):].split(".")[0])
        marker = jvm.org.apache.hadoop.fs.Path(snap.getPath(), SUCCESS_MARKER)
        if upto > best[0] and (before is None or upto < before) and fs.exists(marker):
            best = (upto, snap.getPath().toString())
    return best


def _read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_live_table(
    spark: SparkSession, sink: str, keys: list[str], schema: str, before: int | None = None
) -> DataFrame:
    """One row per key over the latest snapshot and all later batches.

    Counts are summed; of any other column the greatest value is kept. With
    ``before``, only batches with a smaller id take part.
    """
    upto, snapshot = _latest_snapshot(spark, sink, before)
    folders = list(_finished_attempts(spark, sink, upto, before).values()) + ([snapshot] if snapshot else [])
    rows = _read_folders(spark, folders, schema)
    merged = [(F.sum(c) if c == COUNT else F.max(c)).alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*merged)


def compact_live_table(spark: SparkSession, sink: str, keys: list[str], schema: str) -> str | None:
    """Fold the finished batches of a live table into a new snapshot.

    Readers then start from the snapshot and read only later batches, so
    reading cost stays bounded however long the stream runs. Batch folders
    are left in place. Returns the snapshot folder, or None when there is
    nothing new to fold. Run it between runs of the stream.
    """
    upto, _ = _latest_snapshot(spark, sink)
    newer = _finished_attempts(spark, sink, after=upto)
    if not newer:
        return None
    last = max(newer)
    folder = f"{sink}/snapshots/upto={last}.{uuid.uuid4().hex}"
    read_live_table(spark, sink, keys, schema, before=last + 1).write.parquet(folder)
    return folder


def live_counts(
    spark: SparkSession, landing: str, out: str, keys: dict[str, tuple[Column, str]], files_per_batch: int | None
) -> DataFrame:
    """Live placements per key; ``keys`` gives each key's expression and type."""
    columns = [column.alias(name) for name, (column, _) in keys.items()]

    def count(parsed: DataFrame, batch_id: int) -> DataFrame:
        return parsed.where("valid").groupBy(*columns).agg(F.count(F.lit(1)).alias(COUNT))

    each_batch(spark, landing, out, count, files_per_batch)
    schema = ", ".join(f"{name} {kind}" for name, (_, kind) in keys.items())
    return read_live_table(spark, f"{out}/table", list(keys), f"{schema}, {COUNT} BIGINT")


# Live analyses ---------------------------------------------------------------


def stream_color_counts(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Live placements per color; returns the table after the run."""
    return live_counts(spark, landing, out, {"color": (F.col("color"), "STRING")}, files_per_batch)


def stream_user_counts(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Live placements per user; the first ten by count feed a live top list."""
    return live_counts(spark, landing, out, {"user_id": (F.col("user_id"), "STRING")}, files_per_batch)


def stream_hourly_counts(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Live placements per hour; a late line updates its own hour."""
    return live_counts(spark, landing, out, {"hour": (hour_label(F.col("ts")), "STRING")}, files_per_batch)


def stream_cell_heat(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Live per-cell counts; shades are relative to the current maximum."""
    cells = {"x": (F.col("x"), "INT"), "y": (F.col("y"), "INT")}
    counts = live_counts(spark, landing, out, cells, files_per_batch)
    return with_global_max(counts).select(
        "x", "y", COUNT, heat_shade(F.col(COUNT), F.col("max_count")).alias("shade")
    )


def stream_canvas_state(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Live visible canvas: each on-canvas cell's latest color by event time.

    A late line changes a cell only if it is later than the cell's current
    placement, or equally late with a smaller color.
    """

    def latest(parsed: DataFrame, batch_id: int) -> DataFrame:
        return parsed.where(F.col("valid") & on_canvas()).groupBy("x", "y").agg(
            F.max(latest_key(F.col("ts"), F.col("color"))).alias("_key"), F.max("ts").alias("last_ts")
        )

    each_batch(spark, landing, out, latest, files_per_batch)
    schema = "x INT, y INT, _key DECIMAL(38,0), last_ts TIMESTAMP_NTZ"
    state = read_live_table(spark, f"{out}/table", ["x", "y"], schema)
    return state.select("x", "y", latest_color(F.col("_key")).alias("color"), "last_ts")


def stream_hourly_counts_watermarked(
    spark: SparkSession, landing: str, out: str, lateness: str = HOUR_LATENESS, files_per_batch=None
) -> DataFrame:
    """Hourly counts that close each hour after an allowance for late lines.

    An hour closes when a batch has brought a placement made ``lateness`` or
    more after the hour's end. Later batches no longer change it: their lines
    of that hour are dropped. Returns ``hour, modification_count, closed`` for
    every hour; those still open when the input ends are not ``closed``.
    """

    def hours(before: int | None = None) -> DataFrame:
        return read_live_table(spark, f"{out}/table", ["hour"], HOUR_SCHEMA, before)

    def closed(known: DataFrame) -> Column:
        newest = known.agg(F.max("latest").cast("string")).first()[0]
        end = F.concat("hour", F.lit(":00:00")).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
        passed = F.lit(newest).cast("timestamp_ntz") >= end + F.expr(f"INTERVAL {lateness}")
        return F.coalesce(passed, F.lit(False))

    def count(parsed: DataFrame, batch_id: int) -> DataFrame:
        counts = parsed.where("valid").groupBy(hour_label(F.col("ts")).alias("hour")).agg(
            F.count(F.lit(1)).alias(COUNT), F.max("ts").alias("latest")
        )
        return counts.where(~closed(hours(before=batch_id)))

    each_batch(spark, landing, out, count, files_per_batch)
    table = hours()
    return table.select("hour", COUNT, closed(table).alias("closed"))


def stream_ingest_files(spark: SparkSession, landing: str, out: str, files_per_batch=None) -> DataFrame:
    """Load files landing in ``landing`` into placements and quarantine tables.

    Each file is loaded once: a restart resumes after the last committed batch,
    and readers of the table see one finished attempt of each batch. Returns
    the placements table.
    """

    def rows(parsed: DataFrame, batch_id: int) -> DataFrame:
        return parsed.select(
            *PLACEMENT_COLUMNS,
            F.when(~F.col("valid"), F.col("line")).alias("line"),
            "reason",
            F.when(F.col("valid"), F.lit(KIND_PLACEMENT)).otherwise(F.lit(KIND_QUARANTINE)).alias("kind"),
        )

    each_batch(spark, landing, out, rows, files_per_batch)
    return loaded_placements(spark, out)


def _loaded(spark: SparkSession, out: str, kind: str) -> DataFrame:
    folders = list(_finished_attempts(spark, f"{out}/table").values())
    return _read_folders(spark, folders, LOAD_SCHEMA).where(F.col("kind") == kind)


def loaded_placements(spark: SparkSession, out: str) -> DataFrame:
    return _loaded(spark, out, KIND_PLACEMENT).select(*PLACEMENT_COLUMNS)


def loaded_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _loaded(spark, out, KIND_QUARANTINE).select("file_name", "line_no", "line", "reason")
