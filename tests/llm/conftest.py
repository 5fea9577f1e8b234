import os
import tempfile

import pytest
from pyspark.sql import SparkSession

#: Rows invented for the tests: NULLs, blanks only, repeated texts and a very long one.
ODD_TEXTS = [
    None, "", " \n\t", "a b c", "a  b\nc", "abc", "é ü x", "tie tie", "tie  tie", "tie\ttie",
    "one two three four " * 40, "one two three four " * 3000, "line\nline\n\nline\nother", "x" * 5000,
    "UPPER CASE WORDS " * 30, "### $$$ %%% " * 40,
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with extra columns whose names clash with those the operators add."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i * 10, "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, id string, blob string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def corpus(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
