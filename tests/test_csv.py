"""Tests for CSV ingestion, checked against Python's csv module. All file contents are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.plans.bronze import (
    infer_schemas,
    malformed_records,
    parse_dataset,
    parse_delivery,
    quarantine_malformed,
)
from marketlake.sources.catalog import SCHEMAS, SOURCE_SCHEMAS
from marketlake.sources.delivery import FileCsvSource, PackedCsvSource, open_csv_source
from tests.awkward_shop import COMMENTS, generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    session_settings,
    write_csv_files,
)


def make_packed_source(spark, dataset, *bodies):
    header = ",".join(SOURCE_SCHEMAS[dataset].names)
    files = [
        (file_id, dataset, f"{header}\n{body}") for file_id, body in enumerate(bodies)
    ]
    return PackedCsvSource(make_dataframe(spark, SCHEMAS["csv_files"], files))


def test_review_comments_round_trip(spark):
    comments = [*COMMENTS, "\r", "a\rb", "\x00", " ", '","', 'linha "um",\n' * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (comment, "o1", "5", comment, comment, "", "") for comment in comments
    )
    reviews = parse_dataset(
        make_packed_source(spark, "order_reviews", buffer.getvalue()), "order_reviews"
    )
    actual = reviews.select(
        "review_id",
        "review_comment_title",
        "review_comment_message",
        F.isnotnull("defect"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (*[comment or None] * 3, False) for comment in comments
    )


def test_malformed_records_are_retained_and_reported_with_raw_text(spark, lake):
    records = [
        "o1,1,boleto,1,9.5",
        "o2,1",
        'o3,1,"a,b",1,9.5,',
        "o4,um,boleto,1,9.5",
        '"",,,,',
        "#o5,2,,,",
        " ",
    ]
    source = make_packed_source(spark, "order_payments", "\r\n".join(records))
    parsed = parse_delivery(source)
    assert collect_sorted_rows(
        parsed["order_payments"]
        .withColumn("defect", F.isnotnull("defect"))
        .drop("file_id")
    ) == [
        (" ", None, None, None, None, True),
        ("#o5", 2, None, None, None, False),
        ("o1", 1, "boleto", 1, 9.5, False),
        ("o2", 1, None, None, None, True),
        ("o3", 1, "a,b", 1, 9.5, True),
        ("o4", None, "boleto", 1, 9.5, True),
        (None, None, None, None, None, False),
    ]
    assert collect_sorted_rows(
        malformed_records(parsed).drop("file_id", "dataset")
    ) == [
        (" ", 1, "too_few_fields", records[6]),
        ("o2", 2, "too_few_fields", records[1]),
        ("o3", 6, "too_many_fields", records[2]),
        ("o4", 5, "unreadable_value", records[3]),
    ]
    assert_same_table(quarantine_malformed(source, lake), malformed_records(parsed))


def test_special_characters_and_wide_records_do_not_corrupt_parsing(spark):
    records = [
        "r1,o1,5,a\uffffb,,,",
        "r2,o2,4,fine,,,",
        "r3" + "," * 21_000,
        'r4,o4,3,5" screen,"half"quoted,,',
    ]
    reviews = parse_dataset(
        make_packed_source(spark, "order_reviews", "\n".join(records)), "order_reviews"
    )
    assert collect_sorted_rows(
        reviews.select(*reviews.columns[4:6], "defect.reason", "defect.field_count")
    ) == [
        ('5" screen', '"half"quoted', None, None),
        ("a\uffffb", None, None, None),
        ("fine", None, None, None),
        (None, None, "too_many_fields", 21_001),
    ]


def read_file_records(
    spark, folder, dataset, whole_file_bytes, max_partition_bytes=1500
):
    source = FileCsvSource(
        spark, open_csv_source(spark, str(folder)).paths, whole_file_bytes
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        return collect_sorted_rows(
            source.records([dataset]).select("file_id", "raw_record")
        )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 0], ids=["read whole", "read in blocks"]
)
@pytest.mark.parametrize("stray", ['5" screen,1,a,SP', 's,1,"never closed,SP'])
def test_handles_unbalanced_quote_and_blank_lines_before_header(
    spark, tmp_path, whole_file_bytes, stray
):
    records = [
        stray,
        *(f"s{i},1,a,SP" for i in range(1000)),
        'last,1,"two\r\n\r\nlines",SP',
    ]
    header = ",".join(SOURCE_SCHEMAS["sellers"].names)
    (tmp_path / "sellers.csv").write_bytes(
        "\r\n".join(["\ufeff", "", header, *records]).encode()
    )
    assert [
        record
        for _, record in read_file_records(spark, tmp_path, "sellers", whole_file_bytes)
    ] == sorted(records)


@pytest.mark.parametrize(
    "parts",
    [["a,b"], ["a,b,c,d,e,f"]],
    ids=["sound lines inside quotes", "only malformed lines"],
)
def test_whole_file_and_block_reads_match_on_fuzzed_input(spark, tmp_path, parts):
    rng, parts = random.Random(0), [
        *parts,
        *'""",,\n\n\n\r\ufeff',
        "\r\n",
        ',"',
        '",',
        '""',
    ]
    files = [
        (file_id, "translation", "".join(rng.choices(parts, k=150)))
        for file_id in range(20)
    ]
    folder = write_csv_files(tmp_path, files)
    whole_file_records, block_records = (
        read_file_records(spark, folder, "category_translation", limit, 60)
        for limit in (10**9, 0)
    )
    assert whole_file_records == block_records


def test_large_file_stages_only_multiline_records(spark, tmp_path):
    comments = [
        "plain",
        '"with, comma"',
        '"two\nlines"',
        '"a ""quoted""\n\n,,,,,,x\nend\n"',
    ]
    records = [
        f'"r{i}",o,5,,{comments[i % 4]},2024-01-01 00:00:00,' for i in range(400)
    ]
    (tmp_path / "order_reviews.csv").write_text(
        "\n".join(["id,order,score,title,text,sent,answered", *records])
    )
    source = FileCsvSource(
        spark, open_csv_source(spark, str(tmp_path)).paths, whole_file_bytes=0
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = source.records(["order_reviews"]).select("raw_record")
        assert collect_sorted_rows(actual) == collect_sorted_rows(zip(records))
    staged = spark.read.parquet(
        *(path for path in actual.inputFiles() if path.endswith(".parquet"))
    )
    assert staged.count() == 1 + 200 and "Exchange" not in physical_plan(actual)


def test_timestamp_parsing_ignores_session_time_zone(spark):
    source = make_packed_source(
        spark, "order_items", "o1,1,p1,s1,2023-03-12 02:30:00,1,1"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        order_item = parse_dataset(source, "order_items").first()
    assert order_item.shipping_limit_date == datetime(2023, 3, 12, 2, 30)


def test_schema_inference_scans_all_values_in_all_files(spark):
    source = make_packed_source(
        spark, "order_payments", "007,1,,1,1\n" * 3000, "8,3000000000,,x,2.5\n", ""
    )
    inferred = infer_schemas(source).select(
        "position", "inferred_type", "matches_declared"
    )
    assert collect_sorted_rows(inferred) == [
        (1, "int", False),
        (2, "bigint", False),
        (3, "string", True),
        (4, "string", False),
        (5, "double", True),
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 300], ids=["read whole", "read in blocks"]
)
def test_file_source_matches_python_csv_reader(spark, tmp_path, whole_file_bytes):
    files = [
        file
        for file in generate_edge_case_tables(seed=2, orders=120)["csv_files"]
        if file[1] in SOURCE_SCHEMAS
    ]
    expected = [
        (dataset, fields)
        for _, dataset, text in files
        for fields in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if fields
    ]
    source = FileCsvSource(
        spark,
        open_csv_source(spark, write_csv_files(tmp_path, files)).paths,
        whole_file_bytes,
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = source.records(list(SOURCE_SCHEMAS)).collect()
    assert sorted(
        (row.dataset, next(csv.reader([row.raw_record]))) for row in records
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("header", "is_shuffled"),
    [
        ('\ufeff"product_category_name","product_category_name_english"', False),
        ("nome,name", True),
    ],
    ids=["declared header", "other header"],
)
def test_large_file_of_single_line_records_avoids_shuffle_when_header_matches(
    spark, tmp_path, header, is_shuffled
):
    lines = [f'categoria {i},"category, {i}"' for i in range(200)]
    (tmp_path / "translation.csv").write_bytes(
        "\r\n".join([header, *lines, "", ""]).encode()
    )
    source = FileCsvSource(
        spark, open_csv_source(spark, str(tmp_path)).paths, whole_file_bytes=300
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = source.records(["category_translation"]).select("raw_record")
        assert collect_sorted_rows(records) == collect_sorted_rows(zip(lines))
    assert ("Exchange" in physical_plan(records)) == is_shuffled


@pytest.mark.parametrize(
    "whole_file_bytes", [10**9, 10], ids=["read whole", "read by line"]
)
def test_reads_gzip_files(spark, tmp_path, whole_file_bytes):
    records = ["redes,hammocks", '"velas,\nvelhas",candles']
    (tmp_path / "translation.csv.gz").write_bytes(
        gzip.compress("\n".join(["nome,name", *records]).encode())
    )
    source = FileCsvSource(
        spark, open_csv_source(spark, str(tmp_path)).paths, whole_file_bytes
    )
    assert collect_sorted_rows(
        source.records(["category_translation"]).select("raw_record")
    ) == collect_sorted_rows(zip(records))


def test_files_are_mapped_to_datasets_by_name(spark, tmp_path):
    datasets = {
        "2024_orders_dataset.csv": "shop_orders",
        "2024_order_items_dataset.csv": "order_items",
        "category_name_translation.csv": "category_translation",
    }
    for name in (*datasets, "orders.txt", "_sellers.csv", "notes.csv"):
        (tmp_path / name).touch()
    paths = open_csv_source(spark, str(tmp_path)).paths
    assert {
        path.rpartition("/")[2]: dataset for dataset in paths for path in paths[dataset]
    } == datasets


def test_folder_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        open_csv_source(spark, str(tmp_path))
