"""Compare Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "content_item",
    "subscriber",
    "feed_integration",
    "feed_topic",
    "puller_state",
    "landed_page",
    "chat_update",
    "setup_event",
    "order_event",
    "application_event",
    "rollout_service",
    "traffic_sample",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        else:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    import datetime as dt
    import decimal

    import numpy as np

    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return round(float(v), 9)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if hasattr(v, "asDict"):
        return tuple((k, _plain(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _plain(x)) for k, x in v.items())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    norm = normalize(df)
    rows = [tuple(_plain(x) if not isinstance(x, pd.Timestamp) else x.to_pydatetime() for x in r) for r in norm.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is not None, str(x)) for x in r))


def spark_rows(sdf) -> list[tuple]:
    rows = []
    for r in sdf.collect():
        rows.append(tuple(_plain(x) for x in r))
    return sorted(rows, key=lambda r: tuple((x is not None, str(x)) for x in r))


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duck(sf_dir)
    cur = con.execute(sql)
    out = [tuple(_plain(x) for x in r) for r in cur.fetchall()]
    return sorted(out, key=lambda r: tuple((x is not None, str(x)) for x in r))


def assert_same(sdf, sf_dir: str, sql: str) -> None:
    got = spark_rows(sdf)
    want = duck_rows(sf_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got {a}\nwant {b}"
