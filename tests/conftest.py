import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["settlement_lines", "stock_snapshots", "sale_feed", "order_feed", "price_listings",
          "subject_tariffs", "catalog_items", "item_barcodes", "valuation_ledger", "trade_headers",
          "trade_lines", "group_tree"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("consigna-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="consigna-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _text(v):
    if v is None:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        t = str(pd.Timestamp(v))
        return t[:10] if t.endswith(" 00:00:00") else t
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str(list(v.tolist() if hasattr(v, "tolist") else v))
    return str(v)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key, rtol=1e-6, atol=1e-4):
    key = [key] if isinstance(key, str) else list(key)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_numeric_dtype(w) and not pd.api.types.is_bool_dtype(w):
            g = pd.to_numeric(g.astype(object).where(g.notna(), None), errors="coerce").astype(float)
            w = pd.to_numeric(w.astype(object).where(w.notna(), None), errors="coerce").astype(float)
            assert ((g - w).abs() <= atol + rtol * w.abs()).where(w.notna(), g.isna()).all(), c
        else:
            gs = g.astype(object).where(g.notna(), None).map(_text)
            ws = w.astype(object).where(w.notna(), None).map(_text)
            bad = [(a, b) for a, b in zip(gs, ws) if a != b]
            assert not bad, (c, bad[:5])
