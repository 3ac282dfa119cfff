"""Session helpers: the shared work folder and lineage cuts.

Jobs that must cut lineage or park intermediate tables use the folder named by
the cluster in ``spark.checkpoint.dir``. Only when a session has none (a local
session, as in tests) does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

from pixellog.sinks.files import write_bytes

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring Spark to use it.

    The folder comes from ``spark.checkpoint.dir``. A local session without
    that setting gets a new private folder; a cluster session without it is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(
        CHECKPOINT_CONF, None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="pixellog-work-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    # Spark adds a per-application sub folder; return the effective one.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder for one intermediate table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared work folder.

    The result survives the loss of any executor and its plan no longer
    repeats the upstream work.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Jobs that run Python inside tasks (PNG rendering, file export) call this
    first. The package's sources are zipped into the shared work folder and
    added with ``addPyFile``, once per Spark application; workers that have
    the package installed are unaffected.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    data = buffer.getvalue()
    name = f"pixellog-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    path = f"{work_dir(spark)}/{name}"
    write_bytes(path, data)
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
