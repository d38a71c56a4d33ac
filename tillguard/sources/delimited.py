"""Parse semicolon-delimited transaction files, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files in a scan and cannot distinguish lines with too many
fields from lines with too few, so lines are split with Spark expressions instead. Python only reads the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.schemas import TRANSACTION_COLUMNS
from tillguard.sources.drop_folder import DropFolder

SEPARATOR = ";"
TIME_COLUMN = "transaction_date"
# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_LINE_END = r"\r?(?:\n|\z)"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"{SEPARATOR}({_QUOTED}(?={SEPARATOR}|\z)|[^{SEPARATOR}]*)"


def read_transaction_files(folder: DropFolder, files_df: DataFrame) -> DataFrame:
    """Return one row per line with ``file_path``, ``is_header``, any parse error in ``problem``, and the feed columns."""
    lines_df = (
        _with_header_layout(folder.text_pieces(files_df))
        .selectExpr("*", "is_valid_utf8(string(piece)) AS is_utf8")
        .withColumn(
            "line", F.explode(F.split(F.col("piece").cast("string"), _LINE_END))
        )
        .filter("line != ''")
        .withColumn("fields", split_fields("line"))
    )
    raw_df = lines_df.withColumns(
        {name: F.expr(f"get(fields, {name}_position)") for name in TRANSACTION_COLUMNS}
    )
    unquoted_df = raw_df.withColumns(
        {name: field_text(F.col(name)) for name in TRANSACTION_COLUMNS}
    )
    raw_timestamp = F.col(TIME_COLUMN)
    parsed_df = unquoted_df.withColumn(
        "time",
        F.when(
            raw_timestamp.rlike(TIME_PATTERN), raw_timestamp.try_cast("timestamp_ntz")
        ),
    )
    parse_error = F.expr(f"""
        CASE WHEN NOT is_utf8 THEN 'the file is not UTF-8'
             WHEN line = header OR header_problem IS NOT NULL THEN header_problem
             WHEN size(fields) > header_size THEN 'a line has more fields than the header'
             WHEN {TIME_COLUMN} IS NOT NULL AND time IS NULL THEN concat('not a real time: ', {TIME_COLUMN})
        END""")
    records_df = parsed_df.withColumns(
        {
            "is_header": F.expr("line = header"),
            "problem": parse_error,
            TIME_COLUMN: F.col("time"),
        }
    )
    return records_df.select("file_path", "is_header", "problem", *TRANSACTION_COLUMNS)


def split_fields(line_column: str) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the regular expression."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line_column), F.lit(_FIELD)
    )
    return F.when(F.col(line_column).contains('"'), quote_aware_fields).otherwise(
        F.split(line_column, SEPARATOR)
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _with_header_layout(chunks_df: DataFrame) -> DataFrame:
    """Add each column's position in the file header, the header size and any header validation error."""
    expected_columns_sql = ", ".join(f"'{name}'" for name in TRANSACTION_COLUMNS)
    return chunks_df.withColumn(
        "names", F.transform(split_fields("header"), field_text)
    ).selectExpr(
        "file_path",
        "header",
        "piece",
        "size(names) AS header_size",
        f"""CASE WHEN array_position(names, '{TIME_COLUMN}') = 0 THEN 'the header lacks {TIME_COLUMN}'
                 WHEN size(array_except(names, array({expected_columns_sql}))) > 0 THEN 'the header names an unknown column'
                 WHEN size(array_distinct(names)) < size(names) THEN 'the header repeats a column'
            END AS header_problem""",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_position"
            for name in TRANSACTION_COLUMNS
        ),
    )
