"""Fixtures for small test corpora. All of their texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubsync.llm.corpus import DOCUMENTS_SCHEMA
from hubsync.llm.vocabulary import Vocabulary

# Column names the operators use internally, added to every test corpus to expose collisions.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "key",
    "line",
    "size",
    "shard",
    "score",
    "fingerprint",
    "token_ids",
)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from dictionaries. Missing fields are null."""

    def build(rows, schema: str):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return spark.createDataFrame(
            pa.Table.from_pylist(list(rows), arrow_schema)
        ).coalesce(2)

    return build


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds documents from texts or dicts. Default IDs count from 0."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )

    def build(*docs):
        rows = (d if isinstance(d, dict) else {"text": d} for d in docs)
        extras = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        return frame(
            ({"doc_id": n, **extras, **row} for n, row in enumerate(rows)), schema
        )

    return build


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
