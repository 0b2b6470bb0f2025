"""Split CSV files into records, preserving the raw text of each.

Spark's multiline CSV reader processes each file in a single task and does not keep the raw text of every
record it repairs. Splitting records before parsing them allows parallel reads and preserves the raw text.

As in RFC 4180, a field is quoted if it starts and ends with a quote and escapes inner quotes by doubling them.
Any other quote is a literal character, so a stray quote does not corrupt other records. A file's header is its
first record, after any byte order mark and empty lines. These rules apply regardless of file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.parsing import TYPE_PATTERNS, is_full_match
from marketlake.operators.ordered import with_prefix_sums
from marketlake.sources.scratch import materialize

MAX_WHOLE_FILE_BYTES = 16 * 2**20
RECORDS_PER_CHUNK = 1000

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = f'"{QUOTED_CONTENT_PATTERN}"'

# A non-empty sequence of plain text, quoted fields, stray quotes, and carriage returns that are not line endings.
_RECORD_PATTERN = rf'(?!\A\ufeff)(?:[^"\r\n]++|(?<=\A|\A\ufeff|[,\n]){QUOTED_FIELD_PATTERN}(?=,|\r?\n|\r?\z)|"|\r(?!\n|\z))++'


def _split_records(df: DataFrame, text_column: str, has_header: Column) -> DataFrame:
    records = F.posexplode(
        F.regexp_extract_all(text_column, F.lit(_RECORD_PATTERN), 0)
    ).alias("index", "raw_record")
    return (
        df.select("*", records)
        .filter((F.col("index") > 0) | ~has_header)
        .drop(text_column)
    )


def split_csv_texts(files_df: DataFrame) -> DataFrame:
    """Explode each ``csv_text`` into one ``raw_record`` row per record, skipping the header.

    File sizes can vary widely, so records are repartitioned in chunks before parsing to avoid skew.
    """
    records_df = _split_records(files_df, "csv_text", has_header=F.lit(True))
    return records_df.repartition(
        "file_id", F.floor(F.col("index") / RECORDS_PER_CHUNK)
    ).drop("index")


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Recursively read files with ``schema`` from ``paths`` into ``raw_record`` rows, with the path as ``file_id``.

    Files of up to ``whole_file_bytes`` are read whole. Larger files are scanned twice in parallel,
    and only the text of multiline and malformed records is shuffled.
    """

    def read_text(**options: str | bool) -> DataFrame:
        return spark.read.text(list(paths), recursiveFileLookup=True, **options).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("text"),
        )

    is_small_file = F.col("size") <= whole_file_bytes
    records_df = _split_records(
        read_text(wholetext=True).filter(is_small_file), "text", F.lit(True)
    ).select("file_id", "raw_record")
    lines_df = read_text(lineSep="\n").filter(~is_small_file)
    return (
        records_df
        if lines_df.isEmpty()
        else records_df.unionByName(_assemble_records(lines_df, schema))
    )


def _assemble_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Assemble lines into records. Valid single-line records skip the shuffle; other lines are merged and re-split."""

    def build_field_pattern(type_name: str) -> str:
        type_pattern = TYPE_PATTERNS.get(type_name)
        return (
            f'(?:{type_pattern}|"(?:{type_pattern})?")?'
            if type_pattern
            else f'(?>{QUOTED_FIELD_PATTERN}|[^,"]*+)'
        )

    text = F.col("text")
    is_valid = is_full_match(
        text,
        ",".join(build_field_pattern(field.dataType.simpleString()) for field in schema)
        + r"\r?",
    )
    skip_shuffle = (
        is_valid
        & ~text.contains(schema.names[0])
        & ~_may_open_quoted_field(text)
        & ~_may_close_quoted_field(text)
    )
    spans_df = materialize(
        _merge_multiline_spans(lines_df, skip_shuffle), "csv-stretches"
    )
    if spans_df.filter("lacks_line").isEmpty():
        unshuffled_df = lines_df.filter(skip_shuffle)
    else:
        # A header or a line inside a quoted field was mistaken for a valid record, so fall back to shuffling all lines.
        spans_df = _merge_multiline_spans(lines_df, F.lit(False))
        unshuffled_df = lines_df.limit(0)
    reassembled_df = _split_records(spans_df, "text", F.col("has_header")).select(
        "file_id", "raw_record"
    )
    return reassembled_df.union(
        unshuffled_df.select("file_id", F.regexp_replace(text, r"\r\z", ""))
    )


def _may_open_quoted_field(line: Column) -> Column:
    return line.contains('"') & line.rlike(rf'(?:\A|,)"{QUOTED_CONTENT_PATTERN}\z')


def _may_close_quoted_field(line: Column) -> Column:
    return line.contains('"') & line.rlike(rf'\A{QUOTED_CONTENT_PATTERN}"(?:,|\r?\z)')


def _merge_multiline_spans(lines_df: DataFrame, skip_shuffle: Column) -> DataFrame:
    """Merge lines that a quoted field may span into one ``text``, excluding those matching ``skip_shuffle``.

    A multiline field opens on a line with an unescaped quote and closes on the next line that has one.
    ``lacks_line`` indicates that an excluded line belongs to the span or is a header.
    """
    text = F.col("text")
    has_unescaped_quote = text.contains('"') & ~is_full_match(
        text, QUOTED_CONTENT_PATTERN
    )
    line_flags_df = lines_df.select(
        "file_id",
        "block",
        F.monotonically_increasing_id().alias("line"),
        (~text.isin("", "\r")).alias("is_filled"),
        F.when(has_unescaped_quote, _may_open_quoted_field(text)).alias("opens"),
        F.when(has_unescaped_quote, _may_close_quoted_field(text)).alias("closes"),
        F.when(~skip_shuffle, text).alias("text"),
    )
    span_lines_df = materialize(
        _find_lines_to_reassemble(materialize(line_flags_df, "csv-lines")),
        "csv-moved-lines",
    )
    span_start_flag = (~F.col("continues")).cast("int")
    numbered_df = with_prefix_sums(
        span_lines_df,
        {"earlier": span_start_flag},
        block="block",
        order="number",
        within=["file_id"],
    )
    return numbered_df.groupBy(
        "file_id", (F.col("earlier") + span_start_flag).alias("stretch")
    ).agg(
        # Prepend a newline so that a byte order mark at the start of a span is treated as a literal character.
        F.concat_ws(
            "\n",
            F.lit(""),
            F.sort_array(F.collect_list(F.struct("number", "text")))["text"],
        ).alias("text"),
        F.bool_or("is_header").alias("has_header"),
        (F.count("text") <= F.max("number") - F.min("number")).alias("lacks_line"),
    )


def _find_lines_to_reassemble(line_flags_df: DataFrame) -> DataFrame:
    """Return each line to reassemble, with its ``number`` in the file and whether it ``continues`` the previous line."""

    def previous_non_null(
        column: str, order_by: Column, *partition_columns: str
    ) -> Column:
        window = Window.partitionBy("file_id", *partition_columns).orderBy(order_by)
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    line_id = F.col("line")
    quoted_line_id = F.when(F.col("opens").isNotNull(), line_id)
    block_stats_df = line_flags_df.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"),
        F.max(line_id).alias("last_line"),
        F.min(F.when(F.col("is_filled"), line_id)).alias("first_filled"),
        F.max_by("opens", quoted_line_id).alias("opens"),
        F.min_by("closes", quoted_line_id).alias("closes"),
    )
    block_context_df = block_stats_df.select(
        "file_id",
        "block",
        (
            F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
            - F.col("last_line")
        ).alias("offset"),
        F.when(
            previous_non_null("first_filled", F.asc("block")).isNull(),
            F.col("first_filled"),
        ).alias("header"),
        previous_non_null("opens", F.asc("block")).alias("opened_earlier"),
        previous_non_null("closes", F.desc("block")).alias("closed_later"),
    )
    is_header = line_id.eqNullSafe(F.col("header"))
    has_text = F.col("text").isNotNull()
    has_opening_quote = F.coalesce(
        previous_non_null("opens", line_id.asc(), "block"),
        "opened_earlier",
        F.lit(False),
    )
    has_closing_quote = F.coalesce(
        previous_non_null("closes", line_id.desc(), "block"),
        "closed_later",
        F.lit(False),
    )
    return (
        line_flags_df.join(
            materialize(block_context_df, "csv-blocks"), ["file_id", "block"]
        )
        .filter(has_text | is_header | F.col("opens").isNotNull())
        .withColumns(
            {
                "continues": has_opening_quote
                & F.coalesce("closes", has_closing_quote),
                "is_header": is_header,
            }
        )
        .filter(has_text | is_header)
        .select(
            "file_id",
            "block",
            (line_id + F.col("offset")).alias("number"),
            "text",
            "is_header",
            "continues",
        )
    )
