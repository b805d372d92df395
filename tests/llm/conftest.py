import pytest


@pytest.fixture(scope="session")
def choppy_spark(spark):
    """A session with many partitions, tiny Arrow batches and no automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    return session
