"""Shared steps of the end-to-end jobs: inputs, counting in one pass, output folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixellog.functions.parsing import hour_label
from pixellog.operators.counts import COUNT
from pixellog.operators.lines import drop_header_lines, parse_fields, valid_placements
from pixellog.session import cut_lineage, work_dir
from pixellog.sinks.files import ensure_input_exists
from pixellog.sinks.reports import write_table
from pixellog.sources.tables import PLACEMENT_LINES, placement_lines, table_path

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where a job writes its files: ``out_dir``, else the shared work folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{work_dir(spark)}/outputs"


def valid_log_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid placements of the ``placement_lines`` table of ``data_dir``."""
    return valid_placements(placement_lines(spark, data_dir))


class LogCounts:
    """Placements of a raw log counted by several keys, and its invalid lines, from one pass.

    Each of ``keys`` names the columns of one count. One aggregation does them all:
    valid placements are added up within every task, and only invalid lines keep
    their file, number and text. The log itself is never stored. Of each column
    in ``latest``, the greatest value in every group is kept too.
    """

    def __init__(self, lines: DataFrame, *keys: tuple[str, ...], **latest: Column):
        valid, invalid = F.col("valid"), [f"invalid_{name}" for name in QUARANTINE_COLUMNS]
        parsed = parse_fields(drop_header_lines(lines)).withColumn("hour", hour_label(F.col("ts")))
        columns = list(dict.fromkeys(name for key in keys for name in key))
        rows = parsed.select(
            *(F.when(valid, F.col(name)).alias(name) for name in columns),
            *(F.when(~valid, F.col(name)).alias(new) for name, new in zip(QUARANTINE_COLUMNS, invalid)),
            *(F.when(valid, value).alias(name) for name, value in latest.items()),
        )
        self.columns = [*columns, *invalid]
        grouped = rows.groupingSets([*map(list, keys), invalid], *self.columns)
        self.grouped = cut_lineage(
            grouped.agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("set"), *(F.max(name).alias(name) for name in latest))
        )
        self.latest, self.invalid = list(latest), invalid

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, *keys: tuple[str, ...], **latest: Column) -> "LogCounts":
        ensure_input_exists(spark, table_path(data_dir, PLACEMENT_LINES))
        return cls(placement_lines(spark, data_dir), *keys, **latest)

    def _groups(self, key: tuple[str, ...]) -> DataFrame:
        # The grouping id has a bit for each column left out, the first column's highest. Rows that
        # are not of this kind (invalid lines among placements) all have null keys.
        number = sum(1 << bit for bit, name in enumerate(reversed(self.columns)) if name not in key)
        return self.grouped.where((F.col("set") == number) & F.col(key[-1]).isNotNull())

    def by(self, *key: str) -> DataFrame:
        """``*key, modification_count`` for one of the keys, and the ``latest`` columns."""
        return self._groups(key).select(*key, COUNT, *self.latest)

    def write_quarantine(self, path: str) -> None:
        """Write the invalid lines with the first rule they break; repeated rows stay repeated."""
        again = F.explode(F.array_repeat(F.lit(0), F.col(COUNT).cast("int")))
        rows = self._groups(tuple(self.invalid)).select("*", again)
        write_table(rows.select(*(F.col(old).alias(new) for old, new in zip(self.invalid, QUARANTINE_COLUMNS))), path)
