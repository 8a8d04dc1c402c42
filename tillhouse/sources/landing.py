"""Parse landing files into records.

Each landing table row holds a file's full content, so thousands of files are parsed in parallel in the JVM.
Spark's built-in parsers aren't sufficient: ``from_csv`` expects a single line and a fixed column order, and
``from_json`` normalizes numbers (``12.50`` becomes ``12.5``) and accepts input that is not a single array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.values import is_full_match
from tillhouse.sources.feeds import FEEDS, Feed

FILE_SCHEMA = "file_id bigint, source_system string, source_file string, delivered_at timestamp_ntz, content string"
FILE_COLUMNS = ("file_id", "source_system", "source_file", "delivered_at")

# All repetition below is possessive, so matching takes linear time and constant stack space for any file size.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_MEMBER = rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|null|true|false){_SPACE}"
_FLAT_OBJECT = rf"\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?+\}}{_SPACE}"
_ARRAY_OF_FLAT_OBJECTS = (
    rf"{_SPACE}\[{_SPACE}(?:{_FLAT_OBJECT}(?:,{_SPACE}{_FLAT_OBJECT})*+)?+\]{_SPACE}"
)
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})'

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_LINE = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AFTER_COMMA = rf"\G,({_FIELD})"
_INSIDE_AND_AFTER_QUOTES = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_CLOSED_FIELDS = rf"{_CLOSED_FIELD}(?:(?:,|\r?\n){_CLOSED_FIELD})*+"


def read_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landing_files`` Parquet table, which has one row per delivered file."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{data_dir}/landing_files.parquet")


def filter_by_feeds(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    return files.filter(
        F.col("source_system").isin([feed.source_system for feed in feeds])
    )


def parse(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into rows with file metadata, ``unreadable_text``, ``position`` and the declared columns.

    Values are kept as their original strings. Missing and empty values become null, and undeclared fields are dropped.
    ``position`` is the zero-based record index within the file. A file with no records yields one row with a null
    position, with its content in ``unreadable_text`` if it is malformed. Landing folder input is already parsed.
    """
    feed_files = filter_by_feeds(files, [feed])
    if "content" not in files.columns:
        field_exprs = (f"nullif({name}, '') AS {name}" for name in feed.columns)
        return feed_files.selectExpr(
            *FILE_COLUMNS, "unreadable_text", "position", *field_exprs
        )
    return (
        _parse_json_records(feed_files, feed)
        if feed.file_format == "json"
        else _parse_csv_records(feed_files, feed)
    )


def header_position_sql(name: str) -> str:
    """Build SQL for the zero-based index of the last occurrence of ``name`` in ``header``, aliased as ``name``."""
    return f"int(size(header) - nullif(array_position(reverse(header), '{name}'), 0)) AS {name}"


def ends_inside_quotes(text: Column) -> Column:
    """Check whether CSV text ends in an unterminated quoted field."""
    return ~is_full_match(text, _CLOSED_FIELDS)


def _parse_json_records(files: DataFrame, feed: Feed) -> DataFrame:
    schema = f"array<struct<{', '.join(f'{name}: string' for name in feed.columns)}>>"
    numbers_as_text = F.regexp_replace("content", _UP_TO_NEXT_NUMBER, '$1"$2"')
    records = F.when(
        is_full_match(F.col("content"), _ARRAY_OF_FLAT_OBJECTS),
        F.from_json(numbers_as_text, schema),
    )
    field_exprs = (f"nullif(record.{name}, '') AS {name}" for name in feed.columns)
    return (
        files.withColumn("records", records)
        .selectExpr(
            *FILE_COLUMNS,
            "if(records IS NULL, content, NULL) AS unreadable_text",
            "records",
        )
        .selectExpr(
            *FILE_COLUMNS,
            "unreadable_text",
            "posexplode_outer(records) AS (position, record)",
        )
        .selectExpr(*FILE_COLUMNS, "unreadable_text", "position", *field_exprs)
    )


def _parse_csv_records(files: DataFrame, feed: Feed) -> DataFrame:
    header_sql = (
        f"transform({_split_line_sql('get(lines, 0)')}, name -> {_unquote_sql('name')})"
    )
    metadata_exprs = (*FILE_COLUMNS, "string(NULL) AS unreadable_text", "position")
    return (
        files.selectExpr(
            *FILE_COLUMNS, f"regexp_extract_all(content, r'{_LINE}') AS lines"
        )
        .selectExpr(
            *FILE_COLUMNS,
            f"{header_sql} AS header",
            "slice(lines, 2, size(lines)) AS lines",
        )
        .selectExpr(*FILE_COLUMNS, *map(header_position_sql, feed.columns), "lines")
        .selectExpr(
            *FILE_COLUMNS, *feed.columns, "posexplode_outer(lines) AS (position, line)"
        )
        .selectExpr("*", f"{_split_line_sql('line')} AS fields")
        .selectExpr(
            *metadata_exprs,
            *(f"get(fields, {name}) AS {name}" for name in feed.columns),
        )
        .selectExpr(
            *metadata_exprs,
            *(f"nullif({_unquote_sql(name)}, '') AS {name}" for name in feed.columns),
        )
    )


def _split_line_sql(line: str) -> str:
    """Build SQL to split a CSV line into fields, preserving quotes. Most lines have none and use a plain split."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), r'{_FIELD_AFTER_COMMA}')"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote_sql(field: str) -> str:
    quoted, suffix = (
        f"regexp_extract({field}, r'{_INSIDE_AND_AFTER_QUOTES}', {group})"
        for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), concat(replace({quoted}, '""', '"'), {suffix}), {field})"""
