"""Shared fixtures: one local Spark session per test run, with its own scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from collocate.sources.tables import LINES_SCHEMA


@pytest.fixture(scope="session")
def scratch():
    """A fresh folder for this test run; tests write every file under it."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[4]")
               .appName("collocate-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def out_dir(scratch, request):
    """A not-yet-existing output folder unique to the test."""
    return tempfile.mkdtemp(prefix=request.node.name[:40] + "-", dir=scratch) + "/out"


def lines_df(spark, lines, start_key=1):
    """A line corpus from Python strings, with consecutive record keys."""
    return spark.createDataFrame([(start_key + i, s) for i, s in enumerate(lines)], LINES_SCHEMA)


def ngram_lines(rows):
    """Corpus lines from ``(ngram, year, count)`` tuples."""
    return [f"{g}\t{y}\t{c}" for g, y, c in rows]
