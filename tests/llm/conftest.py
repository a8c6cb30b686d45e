from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from tests.llm.samples import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def texts(frame) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a DataFrame from texts, with sequential ``doc_id`` values starting at 0."""
    return lambda values: frame("doc_id bigint, text string", list(enumerate(values)))


@pytest.fixture(scope="session")
def no_documents(frame) -> DataFrame:
    return frame(DOCUMENTS_SCHEMA, [])
