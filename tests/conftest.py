import os
from pathlib import Path

import pytest

from scanledger import build_session
from scanledger.session import configure_session
from scanledger.sinks.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

# Test queries are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-Duser.timezone=UTC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST, to verify that results do not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """A session that simulates cluster scale with tiny AQE thresholds and no auto-broadcast."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture(scope="session")
def samples():
    """The directory containing one set of sample tables per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(samples, tmp_path_factory):
    """Source data directories by name: a realistic sample, edge cases, and empty tables."""
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request, datasets):
    return datasets[request.param]


@pytest.fixture
def deliver(tmp_path):
    """A function that appends rows to this test's source tables.

    Each call writes one new file per table and returns the data directory.
    """
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def warehouse(spark, target):
    return Warehouse(spark, target)
