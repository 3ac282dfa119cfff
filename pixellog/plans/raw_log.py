"""The stored raw log: every line of every delivered file, each file added once.

The log is the ``placement_lines`` table of a data folder. Each import writes
its files into a hidden folder and then renames that to ``load=<time>-<id>``, so
readers of the table see all lines of an import or none.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.operators.sizing import broadcast_if_small
from pixellog.session import cut_lineage
from pixellog.sinks.files import ensure_input_exists, hadoop_fs, path_exists, visible_files
from pixellog.sources.log_files import log_files, read_log_lines
from pixellog.sources.tables import PLACEMENT_LINES, table_path

# Files read at a time, which bounds the list of their names.
FILES_PER_LOAD = 10_000


def add_lines(lines: DataFrame, data_dir: str) -> str:
    """Add ``file_name, line_no, line`` rows to the stored log; returns the name of the load."""
    spark, table = lines.sparkSession, table_path(data_dir, PLACEMENT_LINES)
    others = [name for name in visible_files(spark, table) if not name.startswith("load=")]
    if others:
        raise FileExistsError(f"refusing to add to {table}: it holds {others[0]}, which no import wrote")
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    fresh = f"{table}/_new-{load}"
    lines.select("file_name", "line_no", "line").write.parquet(fresh)
    fs, source = hadoop_fs(spark, fresh)
    if not fs.rename(source, hadoop_fs(spark, f"{table}/load={load}")[1]):
        raise OSError(f"could not rename {fresh}")
    return load


def stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored log with the ``load`` that each line came with; empty before the first import."""
    table, schema = table_path(data_dir, PLACEMENT_LINES), "file_name STRING, line_no BIGINT, line STRING, load STRING"
    if not path_exists(spark, table) or not visible_files(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def import_raw_log_files(spark: SparkSession, log_folder: str, data_dir: str) -> DataFrame:
    """Add the files of ``log_folder`` that the stored log of ``data_dir`` lacks.

    Files are told apart by their exact names; stored ones are neither read nor
    changed. A missing folder raises. Run one import at a time. Returns the whole log,
    ``file_name, line_no, line, added``, where ``added`` marks what this run added.
    """
    ensure_input_exists(spark, log_folder)
    known = stored_lines(spark, data_dir).select("file_name").distinct()
    # Stored, since the log changes below.
    missing = cut_lineage(log_files(spark.read, log_folder).join(broadcast_if_small(known), "file_name", "left_anti"))
    loads, last = [], None
    while True:
        rest = missing if last is None else missing.where(F.col("file_name") > last)
        files = rest.orderBy("file_name").limit(FILES_PER_LOAD).collect()
        if not files:
            break
        loads.append(add_lines(read_log_lines(spark, [file["path"] for file in files]), data_dir))
        last = files[-1]["file_name"]
    return stored_lines(spark, data_dir).select("file_name", "line_no", "line", F.col("load").isin(loads).alias("added"))
