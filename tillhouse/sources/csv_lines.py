"""Read CSV files that may contain malformed records.

Files can be split across tasks at any line boundary, and an unclosed quote corrupts only one record. A *lines*
DataFrame, batch or streaming, has the columns ``file_name`` and ``csv_text`` and one record per row.
``read_records`` reassembles multiline records, which have line breaks inside quoted fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillhouse.functions.casts import DECIMAL_PATTERN, INTEGER_PATTERN
from tillhouse.functions.csv_fields import unquote_field, split_fields
from tillhouse.operators.conform import cast_struct_fields, cast_failure_reason
from tillhouse.operators.frames import union_all, with_column_no_pushdown
from tillhouse.session import materialize

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# Candidate types for schema inference, ordered from narrowest to widest.
_INFERRED_TYPES = (LongType(), DoubleType(), StringType())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into a lines DataFrame."""
    return text_scan_to_lines(spark.read.text(path))


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read records from a file, directory or glob into a lines DataFrame, dropping quoted and unquoted headers.

    A line with an odd number of quotes opens or closes a multiline record. If all such lines in a file pair up,
    its records are reassembled with their original line breaks. Otherwise the file is malformed and is read line
    by line, so that an unmatched quote cannot corrupt the valid records after it.
    """
    text = F.col("csv_text")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("csv_text"),
    )
    quote_index = materialize(_build_quote_index(lines))
    multiline_files = materialize(_find_multiline_files(quote_index))
    records = (
        lines
        if multiline_files.isEmpty()
        else _merge_multiline_records(lines, quote_index, multiline_files)
    )
    records = records.select(
        _decode_file_name(F.substring_index("file", "/", -1)),
        _strip_carriage_return(text).alias("csv_text"),
    )
    return records.filter(F.replace(text, F.lit('"')) != ",".join(columns))


def text_scan_to_lines(text: DataFrame) -> DataFrame:
    """Convert a text file scan to a lines DataFrame."""
    return text.select(_decode_file_name(), F.col("value").alias("csv_text"))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a typed ``record`` with a ``status`` and, if rejected, a ``reason``.

    Empty lines and headers are skipped wherever they occur. The whole record is rejected if it has malformed
    quoting, the wrong number of fields or a value that cannot be cast. Amounts are rounded to the nearest cent.
    """
    columns = schema.fieldNames()
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    fields = F.col("fields")
    raw_record = F.col("texts")
    record = F.col("record")
    values = F.struct(
        *(
            unquote_field(F.get(fields, position)).alias(name)
            for position, name in enumerate(columns)
        )
    )

    parsed_df = with_column_no_pushdown(
        lines, "fields", split_fields(F.col("csv_text"))
    )
    parsed_df = with_column_no_pushdown(parsed_df, "texts", values)
    parsed_df = with_column_no_pushdown(
        parsed_df,
        "record",
        cast_struct_fields(raw_record, string_schema, schema, round_amounts=True),
    )

    is_skipped = _is_empty_or_header(columns)
    reason = (
        F.when(is_skipped, None)
        .when(fields.isNull(), "broken quoting")
        .when(
            F.size(fields) != len(columns),
            F.format_string(f"%d fields, expected {len(columns)}", F.size(fields)),
        )
        .otherwise(cast_failure_reason(raw_record, record, schema))
    )
    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("reason").isNull(), LOADED)
        .otherwise(REJECTED)
    )
    return parsed_df.select(
        "file_name", "csv_text", "record", reason.alias("reason")
    ).withColumn("status", status)


def get_loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records as typed rows."""
    return parsed_df.filter(F.col("status") == LOADED).select("record.*")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name and rejection reason."""
    return parsed_df.filter(F.col("status") == REJECTED).select(
        "file_name", "csv_text", "reason"
    )


def infer_column_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the narrowest compatible type and the non-null and null counts for each file and column.

    All well-formed records are scanned, without sampling. Types that differ between files indicate schema drift.
    """
    type_names = F.lit([data_type.simpleString() for data_type in _INFERRED_TYPES])
    return (
        _infer_value_types(lines, columns)
        .groupBy("file_name", "position")
        .agg(
            F.max("type_no").alias("type_no"),
            F.count("type_no").alias("value_count"),
            F.count_if(F.col("type_no").isNull()).alias("null_count"),
        )
        .select(
            "file_name",
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            F.get(type_names, "type_no").alias("inferred_type"),
            "value_count",
            "null_count",
        )
    )


def infer_schema(lines: DataFrame, columns: Sequence[str]) -> StructType:
    """Infer the narrowest schema compatible with all files. Columns with no values default to string."""
    type_indexes = dict(
        _infer_value_types(lines, columns)
        .dropna()
        .groupBy("position")
        .agg(F.max("type_no"))
        .collect()
    )
    return StructType(
        [
            StructField(name, _INFERRED_TYPES[type_indexes.get(position, -1)])
            for position, name in enumerate(columns)
        ]
    )


def discover_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of CSV files, taking column names from a header and types from all values."""
    columns = spark.read.csv(path, header=True, escape='"').columns
    return infer_schema(read_records(spark, path, columns), columns)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header as typed rows. A bad record fails the job, whereas seeding quarantines it."""
    schema = schema or discover_schema(spark, path)
    parsed_df = parse_lines(read_records(spark, path, schema.fieldNames()), schema)
    failure = F.raise_error(F.concat_ws(": ", "file_name", "reason", "csv_text"))
    status = F.when(F.col("status") == REJECTED, failure).otherwise(F.col("status"))
    return get_loaded_records(parsed_df.withColumn("status", status))


def _decode_file_name(encoded_name: Column | str = "_metadata.file_name") -> Column:
    """Decode Spark's URI-encoded file name, in which a plus sign is a literal and not a space."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("csv_text") - F.octet_length(F.replace("csv_text", F.lit('"')))
    ) % 2 == 1


def _build_quote_index(lines: DataFrame) -> DataFrame:
    """Build an index with one row per odd-quote line and one null-text row for each block's even-quote lines.

    ``start`` and ``last`` bound the line positions that a row covers. ``seen`` is the running count of odd-quote
    lines in the block. The even-quote lines before the next odd-quote line span ``first`` to ``stop`` (exclusive).
    Even-quote lines are never shuffled.
    """
    has_odd_quotes = _has_odd_quotes()
    position = F.col("place")
    odd_line_keys = F.when(has_odd_quotes, position).alias("odd_place"), F.when(
        has_odd_quotes, F.col("csv_text")
    ).alias("csv_text")
    line_ranges = lines.groupBy("file", "block", *odd_line_keys).agg(
        F.min(position).alias("start"), F.max(position).alias("last")
    )
    block_window = Window.partitionBy("file", "block").orderBy(
        F.asc_nulls_first("odd_place")
    )
    return line_ranges.select(
        "*",
        F.count("odd_place").over(block_window).alias("seen"),
        F.coalesce(F.col("odd_place") + 1, "start").alias("first"),
        F.coalesce(
            F.lead("odd_place").over(block_window), F.max("last").over(block_window) + 1
        ).alias("stop"),
    ).drop("odd_place")


def _find_multiline_files(quote_index: DataFrame) -> DataFrame:
    """Find files whose odd-quote lines alternately open and close a quoted field and are otherwise well-formed.

    Return one row per ``block``. ``earlier`` counts the odd-quote lines in preceding blocks, and ``encloses`` flags
    blocks with even-quote lines inside a quoted field. Each block is validated for both starting states, outside
    and inside quotes, so no task needs all the lines of a file.
    """
    text = F.col("csv_text")
    quote = F.lit('"')
    file_window = Window.partitionBy("file")

    def build_block_checks(
        opens_quote: Column, start_state: str
    ) -> tuple[Column, Column]:
        balanced_text = F.when(opens_quote, F.concat(text, quote)).otherwise(
            F.concat(quote, _strip_carriage_return(text))
        )
        return (
            F.bool_and(text.isNull() | split_fields(balanced_text).isNotNull()).alias(
                f"sound_{start_state}"
            ),
            F.bool_or(opens_quote & (F.col("first") < F.col("stop"))).alias(
                f"encloses_{start_state}"
            ),
        )

    def resolve_check(name: str) -> Column:
        return F.when(F.col("earlier") % 2 == 0, F.col(f"{name}_outside")).otherwise(
            F.col(f"{name}_inside")
        )

    blocks = quote_index.groupBy("file", "block").agg(
        F.min("start").alias("start"),
        F.max("last").alias("last"),
        F.count(text).alias("odd"),
        *build_block_checks(F.col("seen") % 2 == 1, "outside"),
        *build_block_checks(F.col("seen") % 2 == 0, "inside"),
    )
    return (
        blocks.withColumn(
            "earlier", F.sum("odd").over(file_window.orderBy("block")) - F.col("odd")
        )
        .withColumns(
            {
                "sound": F.bool_and(resolve_check("sound")).over(file_window),
                "all_odd": F.sum("odd").over(file_window),
            }
        )
        .filter("sound AND all_odd > 0 AND all_odd % 2 = 0")
        .select(
            "file",
            "block",
            "start",
            "last",
            "earlier",
            resolve_check("encloses").alias("encloses"),
        )
    )


def _filter_quote_index(quote_index: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``quote_index`` to ``files`` and convert ``seen`` to a running count per file."""
    joined_df = quote_index.join(
        files.select("file", "block", "earlier"), ["file", "block"]
    )
    return joined_df.withColumn("seen", F.col("earlier") + F.col("seen"))


def _find_lines_inside_quotes(quote_index: DataFrame, files: DataFrame) -> DataFrame:
    """Return the position (``place``) of each even-quote line in ``files`` that is inside a multiline record."""
    quoted_ranges = _filter_quote_index(quote_index, files).filter(
        "seen % 2 = 1 AND first < stop"
    )
    return quoted_ranges.selectExpr(
        "seen", "explode(sequence(first, stop - 1)) AS place"
    )


def _line_positions_match(lines: DataFrame, files: DataFrame) -> bool:
    """Return whether every block in ``files`` has the same range of line positions in ``lines``."""
    blocks = lines.groupBy("file", "block").agg(
        F.min("place").alias("start"), F.max("place").alias("last")
    )
    return files.join(blocks, blocks.columns, "left_anti").isEmpty()


def _merge_multiline_records(
    lines: DataFrame, quote_index: DataFrame, files: DataFrame
) -> DataFrame:
    """Reassemble multiline records, passing all other lines through unchanged.

    ``quote_index`` holds the first and last line of each multiline record. Lines in between are identified only by
    position, so ``lines`` is materialized if there are any. If that scan splits the files differently, the
    positions change and the index is rebuilt.
    """
    has_even_quotes = ~_has_odd_quotes()
    if files.filter("encloses").isEmpty():
        even_quote_lines = lines.filter(has_even_quotes).withColumn(
            "seen", F.lit(None).cast("bigint")
        )
    else:
        lines = materialize(lines)
        if not _line_positions_match(lines, files):
            quote_index = materialize(_build_quote_index(lines))
            files = materialize(_find_multiline_files(quote_index))
        even_quote_lines = lines.filter(has_even_quotes).join(
            materialize(_find_lines_inside_quotes(quote_index, files)), "place", "left"
        )
    odd_quote_lines = quote_index.filter("csv_text IS NOT NULL")
    # Odd-quote lines get a null ``place``, so a record's first line sorts before its continuation lines.
    boundary_lines = _filter_quote_index(odd_quote_lines, files).select(
        "file", "block", "seen", "csv_text"
    )
    fragments = even_quote_lines.filter("seen IS NOT NULL").unionByName(
        boundary_lines, allowMissingColumns=True
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("seen", "block", "place", "csv_text"))
    )["csv_text"]
    record_dfs = (
        fragments.groupBy("file", F.ceil(F.col("seen") / 2)).agg(
            F.array_join(sorted_lines, "\n").alias("csv_text")
        ),
        even_quote_lines.filter("seen IS NULL"),
        odd_quote_lines.join(files, ["file", "block"], "left_anti"),
    )
    return union_all(df.select("file", "csv_text") for df in record_dfs)


def _is_empty_or_header(columns: Sequence[str]) -> Column:
    return F.col("csv_text").isin("", ",".join(columns))


def _infer_value_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per field of each well-formed record, with its index in ``_INFERRED_TYPES`` (null if empty)."""
    records = with_column_no_pushdown(
        lines.filter(~_is_empty_or_header(columns)),
        "fields",
        split_fields(F.col("csv_text")),
    )
    value = F.col("value")
    type_index = (
        F.when(value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(), 0)
        .when(value.rlike(DECIMAL_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    return (
        records.filter(F.size("fields") == len(columns))
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .withColumn("value", unquote_field(F.col("field")))
        .select("file_name", "position", type_index.alias("type_no"))
    )
