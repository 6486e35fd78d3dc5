from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str]:
    return (
        pd.read_parquet(f"{corpus}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
