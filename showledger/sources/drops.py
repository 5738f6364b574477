"""The CSV drop format: file naming, dialect and record validation.

A drop contains a header and the 15 listing columns from one fetch run. It is a single file or, when written by
multiple tasks, a folder of part files that each start with the header.

Fields may contain line breaks, so Spark's CSV reader would read each file in a single task. It also silently accepts
misplaced quotes. Drops are therefore read as text lines, with one task per block, and the parity of the preceding
quote count determines whether a line starts a record.
"""

import re
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.text_forms import cast_listing_columns
from showledger.schemas import LISTING_COLUMNS
from showledger.storage.files import FileSystem, literally

# A drop is named after the day and hour of its run, such as 2024032109H_events.csv.
NAME_SUFFIX = "H_events.csv"
HEADER = ",".join(LISTING_COLUMNS)
# Other programs cannot split a CSV file with quoted line breaks, so large drops are written in parts of this size.
RECORDS_PER_PART = 100_000
# A quote still open after this many bytes is treated as unterminated, so one record cannot consume a whole file.
MAX_RECORD_BYTES = 64 << 20

# Quotes are escaped by doubling them, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Atomic groups keep matching time linear and stack depth constant for fields of any length.
_FIELD = '(?>"(?>[^"]*)(?>""[^"]*)*+"|[^",]*)'
_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def drop_name(run_at: datetime) -> str:
    return f"{run_at:%Y%m%d%H}{NAME_SUFFIX}"


def parse_drop_hour(name: str) -> datetime | None:
    """Parse the run hour from a drop name. Return None unless the whole name matches and has a valid date and hour."""
    if not re.fullmatch("[0-9]{10}" + re.escape(NAME_SUFFIX), name):
        return None
    try:
        return datetime(int(name[:4]), int(name[4:6]), int(name[6:8]), int(name[8:10]))
    except ValueError:
        return None


def write_drop_parts(listing: DataFrame, folder: str, by: str) -> None:
    """Write the listing columns as CSV part files partitioned by column ``by``, without a shuffle."""
    writer = listing.select(by, *LISTING_COLUMNS).write.partitionBy(by)
    writer.options(
        **_DIALECT, header=True, emptyValue="", maxRecordsPerFile=RECORDS_PER_PART
    ).csv(folder)


def read_drops(spark: SparkSession, folder: str, names: Collection[str]) -> DataFrame:
    """Read the named drops in ``folder`` and parse them into records with ``parse_drop_lines``."""
    paths = [literally(f"{folder}/{name}") for name in names]
    return parse_drop_lines(
        _with_file_metadata(spark.read.options(**_LINE_OPTIONS).text(paths), folder)
    )


def stream_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the drops that land in ``folder``, to be parsed per micro-batch by ``parse_drop_lines``.

    Triggers have no size limit and each drop is published by a single rename, so micro-batches contain complete drops.
    """
    pattern = f"{literally(folder)}/{'[0-9]' * 10}{NAME_SUFFIX}"
    # By default the file source ignores files that are a week older than the newest one it has seen.
    return _with_file_metadata(
        spark.readStream.options(**_LINE_OPTIONS, maxFileAge="36500d").text(pattern),
        folder,
    )


def parse_drop_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of complete files into records with ``drop_name`` and the ``parse_record_fields`` columns.

    The first line of each file is skipped regardless of its content, as are empty lines between records.
    """
    block_keys = ["file", "block"]
    # A line with an odd number of quotes opens or closes a quoted field.
    lines = lines.withColumns(
        {"line": F.monotonically_increasing_id(), "turns": _count_quotes("value") % 2}
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        lines.groupBy(*block_keys)
        .agg(F.expr("sum(turns) - if(block = 0, min_by(turns, line), 0) AS turns"))
        .select(
            *block_keys,
            F.coalesce(F.sum("turns").over(preceding_window), F.lit(0)).alias(
                "turns_before"
            ),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = (
        lines.join(blocks, block_keys)
        .withColumn("place", F.row_number().over(running_window))
        .filter("block > 0 OR place > 1")
        .withColumn(
            "n_turns", F.col("turns_before") + F.sum("turns").over(running_window)
        )
    )
    is_single_line = F.expr("turns = 0 AND n_turns % 2 = 0")
    record_window = Window.partitionBy("file", "record").orderBy("block", "line")
    multiline_records = (
        lines.filter(~is_single_line)
        .withColumn("record", F.expr("(n_turns + 1) DIV 2"))
        .withColumn(
            "bytes_before",
            F.sum(F.octet_length("value") + 1).over(record_window)
            - F.octet_length("value"),
        )
        .filter(F.col("bytes_before") <= MAX_RECORD_BYTES)
        .groupBy("drop_name", "file", "record")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("block", "line", "value"))).value,
                "\n",
            ).alias("value")
        )
    )
    records = (
        lines.filter(is_single_line)
        .select("drop_name", "value")
        .union(multiline_records.select("drop_name", "value"))
    )
    text_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record_text"
    return parse_record_fields(
        records.selectExpr("drop_name", text_expr).filter("record_text != ''")
    )


def parse_record_fields(records: DataFrame) -> DataFrame:
    """Parse the CSV record in ``record_text`` and add the listing columns as strings.

    Fields map by position and empty ones become null. ``splits`` is true for records of exactly 15 well-formed fields.
    """
    unquote_expr = """raw -> if(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    fields_expr = f"""CASE
        WHEN NOT contains(record_text, '"') THEN split(record_text, ',')
        WHEN record_text RLIKE r'{_FIELDS}'
        THEN transform(regexp_extract_all(record_text || ',', r'({_FIELD}),'), {unquote_expr}) END"""
    columns = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(LISTING_COLUMNS)
    )
    # A generator, unlike a projection, stops Spark from inlining the parse expression into each filter on its fields.
    parsed = records.selectExpr("*", f"explode(array({fields_expr})) AS fields")
    return parsed.selectExpr(
        *records.columns,
        f"array_size(fields) <=> {len(LISTING_COLUMNS)} AS splits",
        *columns,
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast records with ``cast_listing_columns``, also setting ``problem`` for those without 15 well-formed fields."""
    problem = (
        F.when(F.col("splits"), F.col("problem"))
        .when(_count_quotes("record_text") % 2 == 1, "a quote that is never closed")
        .when(~F.col("record_text").rlike(_FIELDS), "a quote out of place")
        .otherwise("wrong number of fields")
    )
    return cast_listing_columns(records).withColumn("problem", problem)


def _count_quotes(column: str) -> Column:
    return F.expr(f"""octet_length({column}) - octet_length(replace({column}, '"'))""")


def _with_file_metadata(text: DataFrame, folder: str) -> DataFrame:
    """Add the ``file`` and ``block`` of each line, and ``drop_name``: the path of its drop relative to ``folder``."""
    prefix = FileSystem(text.sparkSession, folder).url_path(folder)
    relative_path = F.substring_index("_metadata.file_path", f"{prefix}/", -1)
    encoded_name = F.concat(
        F.substring_index(F.concat(relative_path, F.lit("/")), ".csv/", 1),
        F.lit(".csv"),
    )
    return text.select(
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
            "drop_name"
        ),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
