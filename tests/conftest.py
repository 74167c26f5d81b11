import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession, functions as F

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("millstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # A zone with daylight saving: calendar bands must still cut at UTC midnight.
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    """Rows as tuples with timestamps as epoch microseconds, floats rounded."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype.startswith("timestamp"):
            cols.append(F.unix_micros(F.col(name)).alias(name))
        elif dtype.startswith("array<timestamp"):
            cols.append(F.transform(F.col(name), lambda t: F.unix_micros(t)).alias(name))
        else:
            cols.append(F.col(name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    sel = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if "TIMESTAMP" in types[c] else f'"{c}"' for c in columns
    )
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {sel} FROM ({sql})").fetchall())
