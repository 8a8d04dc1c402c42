"""Read feed files from a landing folder with Spark's built-in readers, using the same rules for any file size.

Files are matched to feeds by name prefix, e.g. ``orders.json`` or ``order_items_0042.csv``; unmatched files are
ignored. Files must be UTF-8. A JSON file that isn't a single array, or a CSV file with an unterminated quote, is
malformed: none of its records are loaded, and its path is recorded instead of its content. In JSON Lines, only
the malformed line is rejected.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.values import is_full_match, timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import (
    FILE_COLUMNS,
    ends_inside_quotes,
    header_position_sql,
)

_FORMAT_BY_EXTENSION = {"csv": "csv", "json": "json", "jsonl": "json"}
_FIELDS_BY_FORMAT = {
    file_format: list(
        dict.fromkeys(
            name
            for feed in FEEDS
            if feed.file_format == file_format
            for name in feed.columns
        )
    )
    for file_format in ("csv", "json")
}
_JSON_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS_BY_FORMAT["json"])
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ID = "xxhash64(replace(_metadata.file_path, ':///', ':/')) AS file_id"
_ROW_POSITION_EXPRS = (
    _FILE_ID,
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS row",
)


def read_landing_folder(
    spark: SparkSession, folder: str, delivered_at: datetime
) -> DataFrame:
    """Read the records of all feed files under ``folder`` as a single delivery."""
    return read_listed_files(
        _list_files(spark.read, folder, timestamp_ntz_literal(delivered_at))
    )


def read_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a listing of new feed files for :func:`read_listed_files`, using modification time as delivery time."""
    modified_at = F.expr(
        "convert_timezone('UTC', cast(modificationTime AS timestamp_ntz))"
    )
    return _list_files(spark.readStream, folder, modified_at)


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Read the listed files for all feeds, in the record format of :func:`tillhouse.sources.landing.parse`."""
    spark = listing.sparkSession
    listing = materialize(listing, "listing")
    readers = {
        "csv": _read_csv_records,
        "json": _read_json_arrays,
        "jsonl": _read_json_lines,
    }
    path_groups = listing.groupBy("extension").agg(F.collect_list("path")).collect()
    dfs = run_concurrently(
        spark,
        *(
            partial(readers[extension], spark, paths)
            for extension, paths in path_groups
        ),
    )
    columns = dict.fromkeys(
        ["unreadable_text", *_FIELDS_BY_FORMAT["csv"], *_FIELDS_BY_FORMAT["json"]]
    )
    empty = listing.limit(0).selectExpr(
        "file_id", "0L AS position", *(f"string(NULL) AS {name}" for name in columns)
    )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, empty
    )
    unparsed = listing.join(
        records.select("file_id").distinct(), "file_id", "left_anti"
    )
    unparsed = unparsed.selectExpr(
        *FILE_COLUMNS, "if(extension = 'json', path, NULL) AS unreadable_text"
    )
    parsed = lookup(records, listing.select(*FILE_COLUMNS), "file_id", "inner")
    return materialize(
        parsed.unionByName(unparsed, allowMissingColumns=True), "records"
    )


def _list_files(
    reader: DataFrameReader | DataStreamReader, folder: str, delivered_at: Column
) -> DataFrame:
    files = reader.load(
        folder, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup="true"
    )
    file_name = F.substring_index("path", "/", -1)
    source_system_cases = (
        F.when(
            is_full_match(file_name, rf"{feed.name}([_.-].*)?\.{extension}"),
            feed.source_system,
        )
        for feed in FEEDS
        for extension, file_format in _FORMAT_BY_EXTENSION.items()
        if file_format == feed.file_format
    )
    return files.select(
        F.expr(_FILE_ID),
        F.coalesce(*source_system_cases).alias("source_system"),
        file_name.alias("source_file"),
        delivered_at.alias("delivered_at"),
        F.substring_index(file_name, ".", -1).alias("extension"),
        "path",
    ).filter("source_system IS NOT NULL")


def _read_json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(f"{_JSON_SCHEMA}, unreadable_text string")
    return _with_row_position(
        reader.json(
            _escape_glob_paths(paths), columnNameOfCorruptRecord="unreadable_text"
        )
    )


def _read_json_arrays(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files that contain a single JSON array. Other files are omitted, so the caller flags them as malformed.

    Spark reads a malformed file as one all-null record, and silently ignores anything after the first top-level value.
    """
    records = _with_row_position(
        spark.read.schema(_JSON_SCHEMA).json(_escape_glob_paths(paths), multiLine=True)
    )
    is_malformed = F.expr(
        f"count(*) = 1 AND count(coalesce({', '.join(_FIELDS_BY_FORMAT['json'])})) = 0 AS is_broken"
    )
    malformed_files = records.groupBy("file_id").agg(is_malformed).filter("is_broken")
    fragments = spark.read.text(_escape_glob_paths(paths), lineSep="}").selectExpr(
        *_ROW_POSITION_EXPRS,
        r"value RLIKE r'\A\s*\[' AS opens",
        r"value RLIKE r'\A\s*\[?\s*\]\s*[\[{]' AS goes_on",
    )
    is_single_array = F.expr(
        "min_by(opens, struct(block, row)) AND NOT bool_or(goes_on) AS is_one_array"
    )
    array_files = (
        fragments.groupBy("file_id").agg(is_single_array).filter("is_one_array")
    )
    valid_files = materialize(
        array_files.join(malformed_files, "file_id", "left_anti").select("file_id"),
        "arrays",
    )
    empty_files = valid_files.join(
        records.select("file_id").distinct(), "file_id", "left_anti"
    )
    return lookup(records, valid_files, "file_id", "left_semi").unionByName(
        empty_files, allowMissingColumns=True
    )


def _read_csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files with a positional schema sized to the widest header, then map columns by each file's header."""
    file_info = _inspect_csv_files(spark, paths)
    malformed_files = file_info.filter("ends_in_quotes").selectExpr(
        "file_id", "path AS unreadable_text"
    )
    valid_paths, max_columns = (
        file_info.filter("NOT ends_in_quotes")
        .agg(F.collect_list("path"), F.max("width"))
        .first()
    )
    if not valid_paths:
        return malformed_files
    schema = ", ".join(f"field_{index} string" for index in range(max_columns))
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "unescapedQuoteHandling": "STOP_AT_DELIMITER",
    }
    lines = spark.read.schema(schema).csv(_escape_glob_paths(valid_paths), **options)
    # Split lines on LF only, to preserve CRLF inside quoted fields. This leaves a trailing CR on the last field.
    fields = F.array(*lines.columns)
    non_blank_lines = lines.filter(
        fields != F.array(F.lit("\r"), *[F.lit(None)] * (max_columns - 1))
    )
    indexed = _with_row_position(non_blank_lines).select(
        "file_id", "position", fields.alias("fields")
    )
    strip_cr_sql = r"(text, at) -> if(get(fields, at + 1) IS NULL, regexp_replace(text, r'\r\z', ''), text)"
    indexed = indexed.withColumn("fields", F.expr(f"transform(fields, {strip_cr_sql})"))
    headers = indexed.filter("position = 0").selectExpr("file_id", "fields AS header")
    column_indices = materialize(
        headers.selectExpr(
            "file_id", *map(header_position_sql, _FIELDS_BY_FORMAT["csv"])
        ),
        "headers",
    )
    records = lookup(
        indexed.filter("position > 0"), column_indices, "file_id"
    ).selectExpr(
        "file_id",
        "position - 1 AS position",
        *(f"get(fields, {name}) AS {name}" for name in _FIELDS_BY_FORMAT["csv"]),
    )
    return records.unionByName(malformed_files, allowMissingColumns=True)


def _inspect_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan CSV files line by line and return each file's ``path``, header ``width`` and ``ends_in_quotes`` flag.

    Each line containing a quote is evaluated twice: starting outside and inside a quoted field. If both end in the same
    state, the line resets the quote state. After the last reset, each line that would open a quote toggles the state.
    """
    text, quote = F.col("value"), F.lit('"')
    lines = (
        spark.read.text(_escape_glob_paths(paths), lineSep="\n")
        .filter(~text.isin("", "\r"))
        .selectExpr("value", *_ROW_POSITION_EXPRS)
    )
    opens_quote = text.contains(quote) & ends_inside_quotes(text)
    resets_state = text.contains(quote) & (
        opens_quote == ends_inside_quotes(F.concat(quote, text))
    )
    field_count = F.length(text) - F.length(F.replace(text, F.lit(","))) + 1
    columns = {
        "line": F.struct("block", "row"),
        "opens": opens_quote,
        "settles": resets_state,
        "width": field_count,
    }
    lines = materialize(lines.withColumns(columns).select("file_id", *columns), "lines")
    stats = lines.groupBy("file_id").agg(
        F.min_by("width", "line").alias("width"),
        F.expr("max(line) FILTER (WHERE settles) AS settled"),
    )
    toggles = lookup(lines.filter("opens").drop("width"), stats, "file_id").filter(
        "settled IS NULL OR line >= settled"
    )
    files = (
        spark.read.load(_escape_glob_paths(paths), "binaryFile")
        .selectExpr(_FILE_ID, "path")
        .join(stats, "file_id")
    )
    file_info = files.join(toggles.groupBy("file_id").count(), "file_id", "left")
    return materialize(
        file_info.selectExpr("*", "ifnull(count, 0) % 2 = 1 AS ends_in_quotes"),
        "shapes",
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add ``file_id`` and each row's zero-based ``position`` in its file, even if the file is split across tasks."""
    with_ids = materialize(df.selectExpr("*", *_ROW_POSITION_EXPRS), "rows")
    blocks = with_ids.groupBy("file_id", "block").agg(
        F.count("*").alias("size"), F.min("row").alias("first_row")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("size")
    offsets = materialize(
        blocks.select(
            "file_id", "block", (preceding_rows - F.col("first_row")).alias("offset")
        ),
        "offsets",
    )
    with_offsets = lookup(with_ids, offsets, ["file_id", "block"])
    return with_offsets.selectExpr("file_id", "offset + row AS position", *df.columns)


def _escape_glob_paths(paths: list[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
