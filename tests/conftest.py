import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stockroom.operators.cleaning import clean_table
from stockroom.sources.extracts import RAW_COLUMNS


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("stockroom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def raw_frame(spark, table, rows):
    """A raw extract with every column as text; missing columns are null."""
    cols = RAW_COLUMNS[table]
    data = [tuple(None if r.get(c) is None else str(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def clean_frame(spark, table, rows):
    return clean_table(raw_frame(spark, table, rows), table)
