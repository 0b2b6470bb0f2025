"""Check the physical plans of per-document reports: no shuffles, repeated evaluation or unnecessary Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm import corpus, queries
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("report", "python_calls"),
    [
        (queries.token_counts, 1),
        (queries.piece_segmentations, 1),
        (queries.toxicity_scores, 1),
        (queries.personal_data, 0),
        (queries.leaked_secrets, 0),
    ],
)
def test_documents_are_processed_once_without_shuffle(
    spark, corpus_folder, report, python_calls
):
    plan = physical_plan(report(spark, corpus_folder))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert (
        len(re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", plan))
        == plan.count("in_portions(")
        == python_calls
    )


def test_single_small_file_is_repartitioned_to_default_parallelism(
    spark, sample_folder
):
    num_partitions = (
        corpus.documents(spark, sample_folder)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions == spark.sparkContext.defaultParallelism
