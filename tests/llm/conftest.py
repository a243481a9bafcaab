import os

import pyarrow.parquet as pq
import pytest

from ratelake.llm import queries
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import connect


@pytest.fixture(scope="session")
def table_of(spark, tmp_path_factory):
    """Return a factory that writes rows to a few Parquet files and reads them back as a DataFrame."""

    def create_table(rows, schema=DOCUMENTS_SCHEMA):
        path = str(tmp_path_factory.mktemp("rows") / "table")
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(path)
        return spark.read.parquet(path)

    return create_table


@pytest.fixture(scope="session")
def odd_docs(table_of):
    return with_conflicting_columns(table_of(EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(table_of):
    return table_of([])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    def read_rows(table, *columns):
        rows = (
            pq.read_table(f"{sample_dir}/{table}.parquet").select(columns).to_pylist()
        )
        return [tuple(row.values()) for row in rows]

    return read_rows


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect(sample_dir)


@pytest.fixture(scope="session")
def sample_documents(sample_rows):
    return sample_rows("documents", "doc_id", "text")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte", "word"])
def any_tokenizer(request):
    return request.getfixturevalue(f"{request.param}_tokenizer")


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
