import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pickrank import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pickrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pickrank-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def picks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PICKS)


def weights_df(spark, rows):
    return spark.createDataFrame(rows, schemas.WEIGHTS)


# The edge-case fixture: repeats, both tie-breaks, a missing weight, a gap and
# a broker that stops publishing. Weights are z = 900 and y = 100.
EDGE_PICKS = [
    ("2024-01", "A", "x"), ("2024-01", "A", "y"), ("2024-01", "A", "y"),
    ("2024-01", "B", "y"), ("2024-01", "B", "z"),
    ("2024-01", "C", "y"), ("2024-01", "C", "w"),
    ("2024-02", "A", "y"), ("2024-02", "A", "z"),
    ("2024-03", "A", "z"),
    ("2024-03", "B", "x"), ("2024-03", "B", "z"),
]
EDGE_WEIGHTS = [("z", 900), ("y", 100)]
