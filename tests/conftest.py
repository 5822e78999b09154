import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("api_responses", "api_replies", "user_topic", "profile_store", "ingest_commits", "dag_runs",
          "customer", "nation", "events")


def data(name: str) -> str:
    """A folder of landed tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    # Tests run in local mode, so they name their own checkpoint folder.
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]")
               .appName("tributary-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
