"""Comparing Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["applicants", "job_postings", "prospect_lists", "score_requests", "prediction_logs",
          "hire_feedback", "service_events", "gauge_samples"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict(recursive=True), places)
    return value


def rows_of_spark(df, places: int = 6) -> list:
    return sorted((tuple(normalize(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6) -> list:
    return sorted((tuple(normalize(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_rows: list, duck_rows: list) -> None:
    if spark_rows == duck_rows:
        return
    only_spark = [r for r in spark_rows if r not in set(duck_rows)]
    only_duck = [r for r in duck_rows if r not in set(spark_rows)]
    raise AssertionError(
        f"{len(spark_rows)} Spark rows vs {len(duck_rows)} SQL rows; "
        f"only in Spark {only_spark[:3]}; only in SQL {only_duck[:3]}")
