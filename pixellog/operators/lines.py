"""Line-level operators: header removal, parsing, quarantine and log checks.

Input is a table of raw lines ``(file_name, line_no, line)``. Every operator
is a plain DataFrame transformation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixellog.functions import parsing as P
from pixellog.operators.sizing import broadcast_if_small
from pixellog.session import cut_lineage

PLACEMENT_COLUMNS = ["file_name", "line_no", "ts", "user_id", "color", "x", "y"]

# Lines per block when a per-file running maximum is split into blocks, so a
# very large file never lands in one task.
LATE_LINE_BLOCK = 1 << 16


def file_heads(lines: DataFrame) -> DataFrame:
    """Each file's first line: ``(file_name, head)``, one row per file."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("head")
    )


def flag_header_lines(lines: DataFrame) -> DataFrame:
    """Add ``_is_head``: whether a line equals the first line of its file.

    Most files begin with the same header, which every task compares in place.
    Only files that begin differently are looked up by name, so their first
    lines are all that is joined, and the log itself stays where it is.
    """
    heads = cut_lineage(file_heads(lines))
    usual = heads.where(F.col("head").isNotNull()).groupBy("head").count().orderBy(F.desc("count"), "head").first()
    if usual is None:
        return lines.withColumn("_is_head", F.lit(False))
    others = (
        heads.groupBy(F.col("file_name").alias("_head_file"))
        .agg(F.collect_set("head").alias("_heads"))
        .where(F.to_json("_heads") != F.to_json(F.array(F.lit(usual["head"]))))
    )
    own = F.when(F.col("_heads").isNull(), F.col("line") == usual["head"]).otherwise(
        F.array_contains("_heads", F.col("line"))
    )
    return (
        lines.join(broadcast_if_small(others), F.col("file_name") == F.col("_head_file"), "left")
        .withColumn("_is_head", F.coalesce(own, F.lit(False)))
        .drop("_head_file", "_heads")
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove, in every file, each line equal to that file's first line.

    The first line goes too, even when it is a data line; then its exact
    repeats in the same file go with it. A header repeated in another file is
    removed only by that file's own first line. Other rows pass unchanged.
    """
    return flag_header_lines(lines).where(~F.col("_is_head")).drop("_is_head")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add the typed fields, ``valid`` and the first failing ``reason``.

    Fields: ``ts`` (TIMESTAMP_NTZ), ``user_id``, ``color``, ``x``, ``y``
    (INT). A field that fails its rule is null; with fewer than five tokens
    all five are null. ``reason`` is ``fields``, ``time``, ``color`` or
    ``coordinate`` for the first failing check, null for a valid placement.
    """
    tok = lines.withColumn("_tok", P.tokens(F.col("line")))
    enough = F.size(F.col("_tok")) >= P.FIELD_COUNT

    def field(i: int):
        return F.get(F.col("_tok"), i)

    fields = F.struct(
        F.when(enough, P.parse_time(field(0))).alias("ts"),
        F.when(enough, field(1)).alias("user_id"),
        F.when(enough, P.parse_color(field(2))).alias("color"),
        F.when(enough, P.parse_coordinate(field(3))).alias("x"),
        F.when(enough, P.parse_coordinate(field(4))).alias("y"),
        enough.alias("_enough"),
    )
    # The fields come out of a one-row generator. A later filter on them (say,
    # on ``valid``) cannot be pushed below a generator, so each line is split
    # and matched once instead of once per reference inside the filter.
    parsed = tok.select(*lines.columns, F.inline(F.array(fields)))
    reason = (
        F.when(~F.col("_enough"), F.lit(P.REASON_FIELDS))
        .when(F.col("ts").isNull(), F.lit(P.REASON_TIME))
        .when(F.col("color").isNull(), F.lit(P.REASON_COLOR))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit(P.REASON_COORDINATE))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()
    ).drop("_enough")


def _data_lines(lines: DataFrame, header: bool) -> DataFrame:
    return drop_header_lines(lines) if header else lines


def parse_placements(lines: DataFrame, header: bool = True) -> DataFrame:
    """Typed placements of every non-header line, valid or not.

    Columns: ``file_name, line_no, ts, user_id, color, x, y, valid``. With
    ``header=False`` the files are taken to have no header, and every line
    is parsed.
    """
    return parse_fields(_data_lines(lines, header)).select(*PLACEMENT_COLUMNS, "valid")


def valid_placements(lines: DataFrame, header: bool = True) -> DataFrame:
    """The valid placements of a raw log; repeated lines stay repeated.

    Columns: ``file_name, line_no, ts, user_id, color, x, y``.
    """
    return (
        parse_fields(_data_lines(lines, header))
        .where(F.col("valid"))
        .select(*PLACEMENT_COLUMNS)
    )


# What to_placements does with a line that is not a valid placement.
ON_INVALID = ("drop", "keep", "fail")


def to_placements(lines: DataFrame, on_invalid: str = "drop", header: bool = True) -> DataFrame:
    """Turn a raw log into placements, handling invalid lines as asked.

    ``drop`` keeps valid placements only, ``keep`` keeps every line with
    null fields where a rule fails (and ``valid`` false), and ``fail`` makes
    the job raise as soon as a task meets an invalid line.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    parsed = parse_fields(_data_lines(lines, header))
    if on_invalid == "keep":
        return parsed.select(*PLACEMENT_COLUMNS, "valid")
    if on_invalid == "fail":
        # The check sits in a filter so column pruning cannot remove it.
        message = F.concat(
            F.lit("invalid placement ("), F.col("reason"), F.lit(") at "),
            F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
        )
        parsed = parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))
    return parsed.where(F.col("valid")).select(*PLACEMENT_COLUMNS)


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line that is not a valid placement, with its reason.

    Columns: ``file_name, line_no, line, reason``; the line text is unchanged.
    """
    return (
        parse_fields(drop_header_lines(lines))
        .where(~F.col("valid"))
        .select("file_name", "line_no", "line", "reason")
    )


def log_head_sample(lines: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` lines in log order (file name, then line number).

    Lines are returned unchanged, headers and broken lines included. The
    sample comes only from the first files by name: lines are counted per
    file (one row per file), the first ``n`` file names are kept (every file
    has a line, so no more are needed), and a running sum over those gives
    each file its quota of leading lines. A broadcast of at most ``n``
    quotas then selects the lines directly, so no large sort or top-``n``
    over the whole log is needed.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    first_files = per_file.orderBy("file_name").limit(n)
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    quotas = first_files.select(
        "file_name",
        F.least(
            F.col("_lines"), F.lit(n) - F.coalesce(F.sum("_lines").over(before), F.lit(0))
        ).alias("_quota"),
    ).where(F.col("_quota") > 0)
    # A line's number is its 1-based position in its file, so the first
    # ``quota`` lines of a file are those numbered up to the quota.
    picked = lines.join(F.broadcast(quotas), "file_name").where(F.col("line_no") <= F.col("_quota"))
    return picked.select("file_name", "line_no", "line")


def line_digest(line):
    """128-bit MD5 digest of a line's text, a compact key for exact-text grouping."""
    return F.unhex(F.md5(line))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Valid placement lines delivered at least twice, as identical text.

    Columns: ``line, copies, files``. A first pass counts lines by a 16-byte
    digest of their text, so the shuffle never carries the text itself; a
    second pass fetches the text of the repeated digests only, checks that
    each digest stands for one text, and parses those texts.
    """
    kept = drop_header_lines(lines).select("file_name", "line", line_digest(F.col("line")).alias("_digest"))
    repeated = cut_lineage(
        kept.groupBy("_digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
        .where(F.col("copies") >= 2)
    )
    texts = (
        kept.join(broadcast_if_small(repeated.select("_digest")), "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.min("line").alias("line"), F.max("line").alias("_other"))
        .where(
            F.when(F.col("line") == F.col("_other"), F.lit(True)).otherwise(
                F.raise_error(F.lit("two different lines share one digest"))
            )
        )
    )
    return (
        parse_fields(texts.join(repeated, "_digest"))
        .where(F.col("valid"))
        .select("line", "copies", "files")
    )


def late_lines(lines: DataFrame, block: int = LATE_LINE_BLOCK) -> DataFrame:
    """Valid placements that arrive after a later-timed placement of their file.

    ``prior_max`` is the greatest ``ts`` among the file's valid placements on
    smaller line numbers; a row is late when its ``ts`` is smaller.
    ``lag_seconds`` is the gap in seconds, microseconds kept.

    The running maximum is computed in blocks of ``block`` lines: a block's
    own running maximum plus the maximum of all earlier blocks of the file.
    No task ever holds more than one block. Both steps read the stored times,
    so the log is parsed once.
    """
    p = cut_lineage(valid_placements(lines).select("file_name", "line_no", "ts")).withColumn(
        "_block", F.floor(F.col("line_no") / block)
    )
    block_max = p.groupBy("file_name", "_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = block_max.select(
        "file_name", "_block", F.max("_block_max").over(earlier).alias("_before")
    )
    within = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = (
        p.withColumn("_within", F.max("ts").over(within))
        .join(before, ["file_name", "_block"], "left")
        .withColumn("prior_max", F.greatest("_within", "_before"))
    )
    return prior.where(F.col("ts") < F.col("prior_max")).select(
        "file_name",
        "line_no",
        "ts",
        (
            F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max")) / 1e6
        ).alias("lag_seconds"),
    )


def file_ingest_audit(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per delivered file: line, header, valid, invalid and repeated counts.

    ``repeated_lines`` counts valid lines whose exact text already occurred
    on a lower line of the same file; ``registered`` tells whether the exact
    file name appears in the load registry.

    Lines are flagged as headers, parsed, and grouped by file and a 16-byte digest of
    their text, so the shuffle carries digests rather than text. A second,
    small aggregation rolls the groups up per file.
    """
    flagged = flag_header_lines(lines).select("file_name", "line", "_is_head")
    parsed = parse_fields(flagged).select(
        "file_name", "_is_head", "valid", line_digest(F.col("line")).alias("_digest")
    )
    texts = parsed.groupBy("file_name", "_digest").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_is_head").alias("_is_head"),
        F.max("valid").alias("valid"),
    )
    is_valid = ~F.col("_is_head") & F.col("valid")
    is_invalid = ~F.col("_is_head") & ~F.col("valid")
    per_file = texts.groupBy("file_name").agg(
        F.sum("_n").alias("total_lines"),
        F.sum(F.when(F.col("_is_head"), F.col("_n")).otherwise(0)).alias("header_lines"),
        F.sum(F.when(is_valid, F.col("_n")).otherwise(0)).alias("valid_lines"),
        F.sum(F.when(is_invalid, F.col("_n")).otherwise(0)).alias("invalid_lines"),
        F.sum(F.when(is_valid, F.col("_n") - 1).otherwise(0)).alias("repeated_lines"),
    )
    names = registry.select(F.col("file_name").alias("_reg")).distinct()
    return (
        per_file.join(names, F.col("file_name") == F.col("_reg"), "left")
        .select(
            "file_name",
            F.col("total_lines").cast("long"),
            F.col("header_lines").cast("long"),
            F.col("valid_lines").cast("long"),
            F.col("invalid_lines").cast("long"),
            F.col("repeated_lines").cast("long"),
            F.col("_reg").isNotNull().alias("registered"),
        )
    )
