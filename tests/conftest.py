"""Shared fixtures: one local Spark session and the folders of sample ledgers.

``TEST_DATA_DIR`` names the folder that holds the sample ledgers sf0.001, sf0.01 and sf0.1
(and ``odd``, a small ledger full of NULLs, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerspark.session import RECOMMENDED_CONF


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no sample ledger {name} under {root}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerspark-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("ledgerspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for tables a test writes."""
    return str(tmp_path)
