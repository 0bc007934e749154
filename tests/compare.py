"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable form of a value; floats compare exactly (NaN equal to NaN)."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of_spark(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns=None) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    pick = [names.index(c) for c in (columns or names)]
    return names, Counter(tuple(canon(r[i]) for i in pick) for r in rel.fetchall())


def assert_same(df, con, sql: str, columns=None, label: str = "") -> None:
    names, expected = rows_of_duck(con, sql, columns)
    if columns is None:
        assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    got = rows_of_spark(df, columns)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{label}: {sum(expected.values())} expected rows, {sum(got.values())} got; "
        f"missing {list(missing.items())[:3]}, extra {list(extra.items())[:3]}"
    )
