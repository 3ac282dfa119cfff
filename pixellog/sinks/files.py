"""File-system helpers shared by the writers.

Paths may be local or any URI that Spark itself reads and writes: everything
goes through Spark's Hadoop file system on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Marker that Spark writes into every folder it finishes writing.
SUCCESS_MARKER = "_SUCCESS"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def ensure_input_exists(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file ``source`` to ``target``, over an earlier file of that name."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs, old = hadoop_fs(spark, source)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    place = fs.makeQualified(hadoop.Path(target))
    context = hadoop.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(old), place, options)


def publish_file(spark: SparkSession, written: str, target: str) -> None:
    """Make the one data file in the folder ``written`` the file ``target``.

    An earlier ``target`` is replaced in one step, so readers see either the old
    file or the new one.
    """
    fs, source = hadoop_fs(spark, written)
    parts = [status.getPath() for status in fs.listStatus(source) if status.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"expected one data file in {written}, found {len(parts)}")
    replace_file(spark, parts[0].toString(), target)


def visible_files(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` that a reader of the folder takes as data; none if it is absent."""
    fs, path = hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return [name for name in names if name[0] not in "_."]


def write_bytes(path: str, data: bytes, expect_prefix: bytes | None = None) -> None:
    """Write ``data`` to ``path``, replacing an earlier file in one step.

    The bytes go to a new sibling file that is then renamed over ``path``.
    With ``expect_prefix``, an existing file is replaced only if it starts
    with those bytes (for example the PNG signature).
    """
    spark = SparkSession.active()
    fs, target = hadoop_fs(spark, path)
    if fs.exists(target):
        if fs.getFileStatus(target).isDirectory():
            raise FileExistsError(f"refusing to replace folder {path} with a file")
        if expect_prefix is not None and not read_bytes(path).startswith(expect_prefix):
            raise FileExistsError(f"refusing to replace {path}: unexpected content")
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    stream = fs.create(hadoop_fs(spark, partial)[1])
    try:
        stream.write(data)
    finally:
        stream.close()
    replace_file(spark, partial, path)


def file_exists(path: str) -> bool:
    fs, target = hadoop_fs(SparkSession.active(), path)
    return bool(fs.exists(target)) and not fs.getFileStatus(target).isDirectory()


def folder_is_empty(path: str) -> bool:
    """True when ``path`` does not exist or is a folder without entries."""
    fs, target = hadoop_fs(SparkSession.active(), path)
    if not fs.exists(target):
        return True
    return bool(fs.getFileStatus(target).isDirectory()) and len(fs.listStatus(target)) == 0


def read_bytes(path: str) -> bytes:
    spark = SparkSession.active()
    fs, target = hadoop_fs(spark, path)
    stream = fs.open(target)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
