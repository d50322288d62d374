import pytest
from pyspark.sql import DataFrame

from tests.llm.texts import EDGE_CASE_SCHEMA, make_edge_case_documents


@pytest.fixture
def odd_docs(frame) -> DataFrame:
    return frame(make_edge_case_documents(), EDGE_CASE_SCHEMA)


@pytest.fixture
def no_docs(frame) -> DataFrame:
    return frame([], EDGE_CASE_SCHEMA)
