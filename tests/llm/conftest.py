from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "assessed block bucket cell class_id counts digest findings host ids is_query matches n_rows path place position "
    "prefix row rule score spans tokens toxic"
).split()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def wide_frame(frame):
    """Like ``frame``, with extra columns to check that operators handle column name collisions."""
    return lambda rows, schema: frame(rows, schema).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )


@pytest.fixture(scope="session")
def documents(wide_frame):
    return lambda rows: wide_frame(rows, "doc_id bigint, text string")
