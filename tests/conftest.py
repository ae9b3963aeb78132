import math
import os
import sys

import duckdb
import pandas as pd
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ["post_messages", "feed_messages", "post_versions", "post_cells", "warehouse_posts", "labelled_posts",
          "lexicon_lines", "tracked_keywords"]


@pytest.fixture(scope="session")
def spark():
    from postpulse.session import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        import tempfile

        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def normalise(df):
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v).astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got, want):
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(normalise(got), normalise(want))
