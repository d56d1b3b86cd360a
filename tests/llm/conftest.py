import re

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import lit

from tests.llm import corpus


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a task references starloom outside ``llm``, the only subpackage shipped to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"starloom\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.fixture(scope="session")
def docs_of(frame):
    return lambda texts: frame(corpus.documents(texts), corpus.SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    extra_columns = {name: lit("extra") for name in corpus.CONFLICTING_COLUMNS}
    return frame(corpus.make_edge_case_documents(), corpus.SCHEMA).withColumns(
        extra_columns
    )


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], corpus.SCHEMA)
