"""Readers for delimited text files, either on storage or stored as table rows.

Spark's CSV reader applies one schema to all files by position. Column order varies between
source systems, so this module parses each line using the header of its own file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from riskframe.functions.sql_text import to_sql_literal, to_sql_literals, quoted
from riskframe.functions.text import decode_bytes
from riskframe.operators.joins import Lookup
from riskframe.operators.reshape import evaluate_once
from riskframe.runtime import repartition_if_small

# Up to 18 digits always fit in a 64-bit integer.
_INTEGER = to_sql_literal(r"^-?[0-9]{1,18}\z")
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_LINES_PER_BLOCK = 5000
_MAX_PATHS_IN_FILTER = 10_000


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small files as rows of binary ``content``, with their path as ``file_id``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_id", "content")
    )


def parse_tab_separated(
    files: DataFrame, columns: Sequence[str], encoding: str
) -> DataFrame:
    """Parse unquoted TSV files, skipping headers and mapping fields to ``columns`` by position."""
    blocks = _split_into_line_blocks(
        files.select("file_id", decode_bytes("content", encoding).alias("content"))
    )
    fields = blocks.select("file_id", explode("lines").alias("line")).select(
        "file_id", split("line", "\t").alias("fields")
    )
    column_exprs = [
        f"nullif(get(fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return fields.selectExpr("file_id", *column_exprs)


def parse_csv(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse CSV files, given as rows of ``file_id`` and text ``content``, into typed columns.

    Returns ``file_id``, the columns in ``types`` (``string`` or ``bigint``) and, for malformed
    lines, the error ``reason`` and raw ``line``. Headers are normalised by replacing ``-`` with ``_``.
    """
    return _parse_lines(_extract_lines(files, _normalised_header(), list(types)), types)


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Parse CSV files on storage like :func:`parse_csv`, splitting large files across tasks.

    ``file_id`` is the file's path. Only a file's first non-empty line is treated as its header.
    """
    return _parse_lines(
        _read_lines(spark, path, _normalised_header(), list(types)), types
    )


def check_csv_columns(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Check that each declared column is present, fully populated and correctly typed in each file.

    Only lines with the same field count as their header are checked.
    """
    return _validate_columns(_extract_lines(files, col("header"), list(types)), types)


def check_stored_csv_columns(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Run the checks of :func:`check_csv_columns` on the non-empty files at ``path``."""
    return _validate_columns(
        _read_lines(spark, path, col("header"), list(types)), types
    )


def _extract_lines(
    files: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each data ``line`` with its file's layout. A null line is a placeholder for the file."""
    blocks = _with_layout(_split_into_line_blocks(files), header, columns)
    return blocks.select(
        "file_id", "width", "positions", explode_outer("lines").alias("line")
    )


def _read_lines(
    spark: SparkSession, path: str, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Read the files at ``path`` into the format returned by :func:`_extract_lines`."""
    lines = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS block_start",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .filter("line != ''")
    )
    # Column names tend to be longer than values; a header longer than all other lines has no duplicate.
    last_longest_line_order = (
        "max_by(line_order, struct(octet_length(line), line_order))"
    )
    headers = (
        lines.filter("block_start = 0")
        .withColumn("line_order", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(
            min_by("line", "line_order").alias("header"),
            expr(f"{last_longest_line_order} > min(line_order) AS may_repeat"),
        )
    )
    layout_lookup = Lookup.of(_with_layout(headers, header, columns))
    file_layouts = layout_lookup.table
    if not layout_lookup.is_small:
        # A shuffle hash join holds one partition of headers per task and avoids sorting the lines.
        layout_lookup = layout_lookup.narrowed(lambda df: df.hint("shuffle_hash"))
    lines_with_header = layout_lookup.join(lines, ["file_id"], "left")
    missing_header_error = raise_error(
        concat(lit("Found no header at the start of "), "file_id")
    )
    matches_header = expr("block_start = 0 AND line = header")
    is_data = when(col("header").isNull(), missing_header_error).otherwise(
        ~matches_header
    )
    # There are no line numbers, so drop every line in a file's first block that matches the header.
    # If the header may be duplicated, rescan the block to count the matches and restore all but one.
    layout_columns = ["file_id", "width", "positions"]
    data_lines = lines_with_header.filter(is_data).select(*layout_columns, "line")
    duplicate_headers = (
        _prune_files(lines_with_header, file_layouts.filter("may_repeat"))
        .filter(matches_header)
        .groupBy(*layout_columns, "header")
        .count()
        .selectExpr(*layout_columns, "explode(array_repeat(header, int(count) - 1))")
    )
    return data_lines.union(duplicate_headers).union(
        file_layouts.selectExpr(*layout_columns, "string(NULL)")
    )


def _prune_files(lines: DataFrame, target_files: DataFrame) -> DataFrame:
    """Prune the scan of ``lines`` to ``target_files``, unless there are too many for an IN filter."""
    file_rows = target_files.select("file_id").take(_MAX_PATHS_IN_FILTER + 1)
    if len(file_rows) > _MAX_PATHS_IN_FILTER:
        return lines
    return lines.filter(col("file_id").isin([row.file_id for row in file_rows]))


def _validate_columns(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    column_stats_sql = ", ".join(
        f"""struct(
            {to_sql_literal(column)} AS column_name,
            max(positions[{i}]) >= 0 AS present,
            count_if(complete) AS checked_lines,
            count_if(complete AND {_field_sql(i)} = '') AS empty_values,
            count_if(complete AND {dtype != "string"} AND {_is_invalid_integer(_field_sql(i))})
                AS mistyped_values)"""
        for i, (column, dtype) in enumerate(types.items())
    )
    return (
        _with_fields(lines)
        .groupBy("file_id")
        .agg(expr(f"array({column_stats_sql}) AS findings"))
        .select("file_id", inline("findings"))
        .withColumn("passed", expr("present AND empty_values + mistyped_values = 0"))
    )


def _split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Split each file into blocks of non-empty data ``lines``, each with the file's ``header``.

    If the scan is too small to use all cores, the blocks are repartitioned across them.
    """
    unix_text = replace("content", lit("\r\n"), lit("\n"))
    file_lines = files.select(
        "file_id", array_remove(split(unix_text, "\n"), "").alias("lines")
    )
    block_starts = expr(
        f"explode(sequence(2, greatest(size(lines), 2), {_LINES_PER_BLOCK})) AS start"
    )
    blocks = file_lines.select("*", block_starts).selectExpr(
        "file_id",
        "coalesce(get(lines, 0), '') AS header",
        f"slice(lines, start, {_LINES_PER_BLOCK}) AS lines",
    )
    return repartition_if_small(blocks)


def _split_csv_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def _normalised_header() -> Column:
    return translate("header", "-", "_")


def _with_layout(df: DataFrame, header: Column, columns: Sequence[str]) -> DataFrame:
    """Add the header's field count (``width``) and each column's index (``positions``, -1 if absent)."""
    positions = f"transform(array({to_sql_literals(columns)}), c -> int(array_position(names, c)) - 1)"
    df_with_names = df.withColumn("names", _split_csv_fields(header))
    return evaluate_once(
        df_with_names, df.columns, {"width": "size(names)", "positions": positions}
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` and a ``complete`` flag, true if the field count matches the header's."""
    split_lines = lines.withColumn("fields", _split_csv_fields(col("line")))
    return split_lines.withColumn("complete", expr("array_size(fields) <=> width"))


def _field_sql(number: int) -> str:
    """Build SQL for the raw value of the declared column at index ``number``, null if the file lacks it."""
    return f"get(fields, positions[{number}])"


def _is_invalid_integer(text: str) -> str:
    return f"{text} != '' AND {text} NOT RLIKE {_INTEGER}"


def _parse_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    # Check the integer columns in one loop; per-column checks would generate too much code to compile.
    integer_indices = to_sql_literals(
        i for i, dtype in enumerate(types.values()) if dtype != "string"
    )
    is_mistyped = _is_invalid_integer("get(fields, positions[i])")
    mistyped_indices = (
        f"filter(cast(array({integer_indices}) AS array<int>), i -> {is_mistyped})"
    )
    type_error = f"'not_an_integer:' || get(array({to_sql_literals(types)}), get({mistyped_indices}, 0))"
    cast_exprs = [
        f"try_cast(if({_field_sql(i)} = '', NULL, {_field_sql(i)}) AS {dtype}) AS {quoted(column)}"
        for i, (column, dtype) in enumerate(types.items())
    ]
    reason = f"if(complete, {type_error}, 'field_count') AS reason"
    split_lines = _with_fields(lines.filter("line IS NOT NULL"))
    parsed = split_lines.selectExpr("file_id", *cast_exprs, reason, "line")
    return parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
