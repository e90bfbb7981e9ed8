import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import odd_shop, small_shop, write_shop
from tillbook.session import session_builder

# The tests run many small jobs, too short to benefit from the JVM's optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    builder = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to get the plans used for cluster-scale tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_coalescing(spark) -> Iterator[None]:
    """Disable AQE shuffle partition coalescing so that tests can measure skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def generated_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a generated shop dataset with 30,000 order lines."""
    return generated_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a generated shop dataset with 300,000 order lines."""
    return generated_dir("sf0.1")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("small-shop"), **small_shop())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd-shop"), **odd_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty-shop"))
