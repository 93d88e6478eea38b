"""Helpers for building small test tables and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from route_adherence import Dataset
from route_adherence.crosscheck import load_statement
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.schemas import SCHEMAS

AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.route_adherence.minTaskRows": "2",
}

day = date.fromisoformat


def parse_timestamp(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


class Visit(NamedTuple):
    visit_id: int | None
    visit_ts: datetime | None
    checkin_type: str | None
    off_route: str | None
    collaborator: str | None
    supervisor: str | None
    store_label: str | None
    synced_ts: datetime | None


def make_visit(
    visit_id=1,
    at="2026-01-17 10:00",
    checkin="Manual",
    flag="Não",
    who="Bia",
    boss="Ana",
    store="1",
    synced=None,
):
    return Visit(
        visit_id,
        parse_timestamp(at),
        checkin,
        flag,
        who,
        boss,
        store,
        parse_timestamp(synced),
    )


def change(change_id, op, visit_id, **overrides):
    visit_fields = (
        (visit_id, *[None] * 6) if op == "D" else make_visit(visit_id, **overrides)[:7]
    )
    return (change_id, parse_timestamp("2026-03-01"), op, *visit_fields)


def write_rows(path, table_name, rows):
    columns = SCHEMAS[table_name].names
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir, **tables):
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_dataset(spark, rules=None, **tables):
    """Build an in-memory Dataset from the given rows. Unspecified tables are empty."""
    frames = {
        name: create_local_df(spark, tables.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }
    return Dataset(spark, frames=frames, rules=rules)


def make_df(spark, rows, schema_ddl):
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def bag(rows):
    """Return the rows of a DataFrame or iterable as a multiset, with floats rounded to nine decimal places."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def select(data_dir, columns, statement_name, clauses=""):
    """Query one of the library's named SQL statements in DuckDB and return the rows."""
    return (
        connect_duckdb(data_dir)
        .execute(f"SELECT {columns} FROM ({load_statement(statement_name)}) {clauses}")
        .fetchall()
    )


def assert_matches_sql(df, sql, data_dir):
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert bag(df) == bag(expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, properties):
    with restoring(spark, properties):
        for name, value in properties.items():
            spark.conf.set(name, value)
        yield


@contextmanager
def restoring(spark, names):
    original_conf = {name: spark.conf.get(name, None) for name in names}
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_with_conf(spark, properties):
    """Create a new Spark session with the given config overrides."""
    session = spark.newSession()
    for name, value in properties.items():
        session.conf.set(name, value)
    return session


def run_checks_concurrently(request, check):
    """Submit ``check(name, tables)`` for each selected test using a module fixture, and yield the futures by case.

    On tiny tables, single-threaded query planning dominates the runtime, so several queries can run concurrently.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [(params["name"], params["tables"]) for params in test_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
