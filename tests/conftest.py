import tempfile

import pytest

from groovebase.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="groovebase-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="groovebase-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="groovebase-test-")


def line_table(spark, lines, path="datasource1/batch=2026-10-01/part-0.txt", arrived=None):
    """A line table built from texts: one row per line with its byte position."""
    import datetime as dt

    rows, pos = [], 0
    stamp = arrived or dt.datetime(2026, 10, 1, 12, 0, 0)
    for text in lines:
        rows.append((path, pos, stamp, text))
        pos += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, byte_pos bigint, arrived timestamp, line string")
