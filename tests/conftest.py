import pytest

from stayspark.session import build_session
from stayspark.sources.storage import SharedPath
from tests.odd_tables import make_edge_case_tables
from tests.support import append_parquet_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow each task to fail once so that retries can be tested.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables, each split across two Parquet files."""
    tables_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        append_parquet_file(tables_dir, name, rows[: len(rows) // 2])
        append_parquet_file(tables_dir, name, rows[len(rows) // 2 :])
    return str(tables_dir)


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)
