import pytest

from postmart.plans.warehouse import Warehouse
from postmart.queries.snapshot import TABLES, Snapshot
from postmart.relational.sizes import BROADCAST_BYTES, ROWS_PER_TASK
from postmart.session import build_local_session
from tests import odd_rows
from tests.support import data_dir, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = build_local_session("postmart-tests", 4, {"spark.master": "local[4,2]"})
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def wary_spark(spark):
    """A non-UTC session that disables broadcasts and treats keys with 3+ rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set(BROADCAST_BYTES.setting, "-1")
    session.conf.set(ROWS_PER_TASK.setting, "2")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    tables = {name: getattr(odd_rows, name)() for name in TABLES}
    return write_snapshot(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Snapshot(spark, odd_dir)
