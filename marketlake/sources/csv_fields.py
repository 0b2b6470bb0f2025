"""Parse raw CSV records against a declared schema, and infer types to validate that schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.parsing import (
    TYPE_PATTERNS,
    COMPATIBLE_TYPES,
    is_full_match,
    infer_type,
    parse_as,
)
from marketlake.operators.frames import create_literal_df
from marketlake.sources.catalog import INT, TEXT, build_schema
from marketlake.sources.csv_records import QUOTED_FIELD_PATTERN

PARSE_ERROR_COLUMN = "defect"
PARSE_ERROR_SCHEMA = build_schema(
    first_field=TEXT, field_count=INT, reason=TEXT, raw_record=TEXT
)


def _text_column_name(position: int) -> str:
    return f"_text_{position}"


def _fields(record: Column) -> Column:
    """Split a record into fields. Only records containing quotes use the slower regex extraction.

    ``from_csv`` is avoided because its parser limits the field count, and U+FFFF corrupts the next record it reads.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & is_full_match(field, QUOTED_FIELD_PATTERN),
            unescaped,
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _with_text_fields(records_df: DataFrame, num_fields: int) -> DataFrame:
    """Add ``field_count`` and the first ``num_fields`` fields, both as ``_text_*`` columns and as a ``texts`` array.

    Empty and missing fields are null.
    """
    text_columns = {
        _text_column_name(position): F.nullif(F.get("_fields", position), F.lit(""))
        for position in range(num_fields)
    }
    # explode() ensures each record is parsed once; a projection would be re-evaluated for every reference in a filter.
    fields_df = records_df.withColumn(
        "_fields", F.explode(F.array(_fields(F.col("raw_record"))))
    )
    return fields_df.withColumns(
        {
            **text_columns,
            "texts": F.array(*text_columns.values()),
            "field_count": F.size("_fields"),
        }
    )


def _with_parse_errors(
    fields_df: DataFrame, expected_field_count: Column | int, has_invalid_value: Column
) -> DataFrame:
    """Add the remaining ``PARSE_ERROR_SCHEMA`` columns. ``reason`` is null for valid records."""
    reason = (
        F.when(F.col("field_count") < expected_field_count, "too_few_fields")
        .when(F.col("field_count") > expected_field_count, "too_many_fields")
        .when(has_invalid_value, "unreadable_value")
    )
    return fields_df.withColumns(
        {"first_field": F.col(_text_column_name(0)), "reason": reason}
    )


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one dataset's records into ``file_id``, the declared columns and a ``defect`` struct.

    Missing and unparseable fields are null, and extra fields are dropped. ``defect`` is null for
    valid records; for malformed records it holds the error reason and the raw text.
    """
    text_column_names = {
        field.name: _text_column_name(position) for position, field in enumerate(schema)
    }
    parsed_columns = {
        field.name: parse_as(
            text_column_names[field.name], field.dataType.simpleString()
        )
        for field in schema
    }
    parse_failures = (
        F.isnotnull(text_column_names[field.name]) & F.isnull(field.name)
        for field in schema
        if field.dataType != TEXT
    )
    typed_df = _with_text_fields(records_df, len(schema)).withColumns(parsed_columns)
    validated_df = _with_parse_errors(
        typed_df, len(schema), reduce(or_, parse_failures, F.lit(False))
    )
    parse_error = F.when(
        F.col("reason").isNotNull(), F.struct(*PARSE_ERROR_SCHEMA.names)
    )
    return validated_df.select(
        "file_id", *schema.names, parse_error.alias(PARSE_ERROR_COLUMN)
    )


def find_malformed(
    records_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return each malformed record's ``file_id``, ``dataset`` and parse error, in one pass over all datasets."""

    def fails_to_parse(text: Column, type_name: Column) -> Column:
        null_checks = (
            F.when(type_name == name, parse_as(text, name).isNull())
            for name in TYPE_PATTERNS
        )
        return text.isNotNull() & F.coalesce(*null_checks)

    type_names = [
        [field.dataType.simpleString() for field in schema]
        for schema in schemas.values()
    ]
    declared_types = F.map_from_arrays(F.lit(list(schemas)), F.lit(type_names))[
        F.col("dataset")
    ]
    has_invalid_value = F.array_contains(
        F.zip_with("texts", declared_types, fails_to_parse), True
    )
    validated_df = _with_parse_errors(
        _with_text_fields(records_df, max(map(len, type_names))),
        F.size(declared_types),
        has_invalid_value,
    )
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "file_id", "dataset", *PARSE_ERROR_SCHEMA.names
    )


def infer_types(records_df: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Infer the narrowest type that fits all values of each declared column, and compare it to the declared type.

    All datasets are scanned in one pass, using each record's ``dataset`` to look up its schema.
    """
    candidate_types = (
        F.when(F.bool_and(F.col("type").isin(*compatible)), name)
        for name, compatible in COMPATIBLE_TYPES.items()
    )
    inferred_df = (
        _with_text_fields(records_df, max(map(len, schemas.values())))
        .select("dataset", F.posexplode("texts").alias("index", "text"))
        .filter(F.col("text").isNotNull())
        .select("dataset", "index", infer_type("text").alias("type"))
        .groupBy("dataset", "index")
        .agg(F.coalesce(*candidate_types).alias("inferred"))
    )
    declared_df = create_literal_df(
        records_df.sparkSession,
        ("dataset", "index", "column_name", "declared"),
        [
            (dataset, index, field.name, field.dataType.simpleString())
            for dataset, schema in schemas.items()
            for index, field in enumerate(schema)
        ],
    )
    inferred_type = F.coalesce("inferred", F.lit("string"))
    return declared_df.join(inferred_df, ["dataset", "index"], "left").select(
        "dataset",
        "column_name",
        (F.col("index") + 1).alias("position"),
        F.replace(inferred_type, F.lit("_ntz")).alias("inferred_type"),
        (inferred_type == F.col("declared")).alias("matches_declared"),
    )
