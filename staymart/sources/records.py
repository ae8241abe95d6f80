"""Read the raw text and position of CSV records for audits. Ingestion uses Spark's CSV reader.

Spark cannot split a CSV file whose quoted fields may contain newlines, because a task does not know
whether its block begins inside quotes. A line with an odd number of quotes opens or closes such a
field, so counting these few lines per block determines the quote state (Ge et al., SIGMOD 2019, the
two-pass approach). Only the lines of multi-line records are then shuffled.

This assumes that quotes only enclose whole fields. Malformed files raise an error, detected on the
first or last line of a candidate record before the lines between them are collected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from staymart.operators.joins import union_by_name
from staymart.operators.ranking import number_rows_per_group
from staymart.sources.files import Location
from staymart.sources.scratch import materialise

QUOTED_FIELD = r'(?<![^,])(?:"[^"]*+")++(?![^,\r])'
BLOCK_KEYS = ["file_path", "block"]


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Return the path of each row's source file relative to `base_dir`.

    Uses only file metadata, so a filter on the result prunes files without opening them.
    """
    root = Location(spark, base_dir).uri().rstrip("/") + "/"
    encoded = substr("_metadata.file_path", lit(len(root) + 1))
    return when(encoded.contains("%"), percent_decode(encoded)).otherwise(encoded)


def _raise_on_stray_quote(is_malformed: Column, value: Column) -> Column:
    error_message = concat(lit("a stray quote hides the record ends in "), "file_path")
    return when(is_malformed, raise_error(error_message)).otherwise(value)


def _has_unquoted_newline(text: Column) -> Column:
    return regexp_replace(text, QUOTED_FIELD, "").contains("\n")


def _read_lines(spark: SparkSession, base_dir: str, files: list[str]) -> DataFrame:
    """Read lines and assign each a unique `position` that is consecutive within its block.

    The result is materialised because block bounds and positions must match in both passes.
    """
    raw_df = spark.read.text(files, lineSep="\n", recursiveFileLookup=True)
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return materialise(
        raw_df.select(
            relative_path(spark, base_dir).alias("file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            (quote_count % 2).alias("toggle"),
            "value",
        )
    )


def _block_bounds(lines: DataFrame) -> DataFrame:
    """Return each block's position range and the count of quote toggles `before` it in its file."""
    blocks = lines.groupBy(*BLOCK_KEYS).agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("toggle").alias("toggles"),
    )
    file_window = Window.partitionBy("file_path")
    toggle_count = F.sum("toggles")
    prior_toggles = toggle_count.over(file_window.orderBy("block")) - col("toggles")
    is_unclosed = toggle_count.over(file_window) % 2 == 1
    return materialise(
        blocks.withColumn("before", _raise_on_stray_quote(is_unclosed, prior_toggles))
    )


def _span_boundaries(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a boundary row for each block start and each line that toggles the quote state.

    `span` numbers a file's multi-line records. If the lines between this boundary and the next are
    inside quotes, `enclosed_to` is the position of the last such line.
    """
    starts = blocks.select(
        *BLOCK_KEYS, (col("first") - 1).alias("position"), lit(0).alias("toggle")
    )
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("position")
    toggle_count = col("before") + F.sum("toggle").over(block_window)
    end = coalesce(lead("position").over(block_window) - 1, "last")
    in_quotes = toggle_count % 2 == 1
    # Add the missing quote so that a line that opens or closes a field can be validated on its own.
    with_closing = concat("value", lit('\n"'))
    with_opening = concat(lit('"\n'), "value")
    has_stray_quote = _has_unquoted_newline(
        when(in_quotes, with_closing).otherwise(with_opening)
    )
    boundaries = union_by_name([lines.filter(col("toggle") == 1), starts]).join(
        blocks, BLOCK_KEYS
    )
    return boundaries.withColumns(
        {
            "span": _raise_on_stray_quote(has_stray_quote, ceil(toggle_count / 2)),
            "enclosed_to": when(in_quotes & (end > col("position")), end),
        }
    )


def read_records(spark: SparkSession, base_dir: str, files: list[str]) -> DataFrame:
    """Read `files` under `base_dir` as records with `file_path`, `record_text` and `is_header`.

    `block` and `position` give the order of the records within a file.
    """
    lines = _read_lines(spark, base_dir, files)
    blocks = _block_bounds(lines)
    boundaries = materialise(_span_boundaries(lines, blocks))
    positions = explode(sequence(col("position") + 1, "enclosed_to"))
    enclosed = materialise(boundaries.select("span", positions.alias("position")))
    balanced_lines = lines.filter(col("toggle") == 0)

    line = struct("block", "position", "value")
    text = array_join(sort_array(collect_list(line))["value"], "\n")
    is_malformed = _has_unquoted_newline(text)
    multiline_records = (
        union_by_name(
            [
                boundaries.filter(col("toggle") == 1),
                balanced_lines.join(enclosed, "position"),
            ]
        )
        .groupBy("file_path", "span")
        .agg(
            F.min(line)
            .withField("value", _raise_on_stray_quote(is_malformed, text))
            .alias("record")
        )
        .select("file_path", "record.*")
    )
    headers = blocks.filter(col("block") == 0).selectExpr(
        "first AS position", "true AS is_header"
    )
    records = union_by_name(
        [balanced_lines.join(enclosed, "position", "anti"), multiline_records]
    )
    records = records.join(headers, "position", "left").select(
        *BLOCK_KEYS,
        "position",
        col("is_header").isNotNull().alias("is_header"),
        rtrim("value", lit("\r")).alias("record_text"),
    )
    return records.filter(col("record_text") != "")


def number_records(records: DataFrame) -> DataFrame:
    """Convert `read_records` output to `file_path`, a 1-based `record_no` and `record_text`."""
    numbered = number_rows_per_group(
        records, ["file_path"], "block", ["position"], "record_no"
    )
    return numbered.select("file_path", "record_no", "record_text")
