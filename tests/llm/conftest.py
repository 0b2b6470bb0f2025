"""Fixture that splits the sample corpus across several files to mimic a larger corpus."""

import pytest

from marketlake.llm import corpus
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def corpus_folder(spark, sample_folder, tmp_path_factory) -> str:
    tables = {
        name: corpus.read(spark, sample_folder, name).repartition(4)
        for name in ("documents", "labels")
    }
    return write_corpus(tmp_path_factory.mktemp("sample-corpus"), **tables)
