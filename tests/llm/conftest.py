import pytest

from tests.llm.corpus import make_edge_case_documents, write_documents
from tests.support import (
    NO_BROADCAST_CONF,
    get_data_dir,
    collect_records,
    session_settings,
    read_arrow_table,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_documents(
        tmp_path_factory.mktemp("corpus"), make_edge_case_documents()
    )


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, spark, odd_corpus):
    """Yield the sample data, or the edge-case corpus with broadcasts off to mimic large tables."""
    if request.param == "sample":
        yield get_data_dir("sf0.001")
    else:
        with session_settings(spark, NO_BROADCAST_CONF):
            yield odd_corpus


@pytest.fixture
def documents(corpus_dir) -> list[dict]:
    return collect_records(read_arrow_table(corpus_dir, "documents"))
