"""Helpers shared by the tests: data folders, DuckDB views and order-free comparison."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one test data set: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_ROOT, name)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["curated_events", "source_events", "raw_events", "stage_lines", "analyst_labels", "threat_rules"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    import datetime as dt
    import decimal
    import math

    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def as_bag(rows):
    from collections import Counter

    return Counter(tuple(normalise(v) for v in row) for row in rows)
