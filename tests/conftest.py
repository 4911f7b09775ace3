from __future__ import annotations

import os

import pytest

from moodwire.operators.features import Featurizer
from moodwire.operators.scoring import Classifier, LinearModel
from moodwire.runtime import create_small_dataframe
from moodwire.session import build_session
from tests import examples, odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session("moodwire-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """A factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_small_dataframe(spark, list(rows), schema)


@pytest.fixture(scope="session")
def classifier(frame):
    """A classifier whose weights are ``examples.WEIGHTS``."""
    weights_df = frame(examples.WEIGHTS.items(), "bucket int, weight double")
    return Classifier(LinearModel("tiny", weights_df, Featurizer(examples.STOP_WORDS)))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """A data directory with the small sample tables plus edge-case rows."""
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return odd_tables.write_edge_case_tables(source_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    """A data directory in which all tables are empty except for the saved models."""
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return odd_tables.write_empty_tables(source_dir, tmp_path_factory.mktemp("empty"))
