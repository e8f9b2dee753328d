"""Helpers for building test data and comparing results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderflow.sources.raw import RawTables
from orderflow.sources.schemas import LANDING_FILES, SOURCES

SCHEMAS = SOURCES | {"landing_files": LANDING_FILES}
APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)

ITEM_HEADER = ",".join(SOURCES["order_items"].names)
EXPORTS = {
    "order_events": """order_id,store_id,customer_id,event_seq,event_ts,op,order_status
O1,S1,C1,1,05/09/2024 10:00,c,pending
O1,S1,C1,2,2024-05-09 11:00:00,u, Completed
O2,S1,,1,2024-05-10 10:00:00,c,pending
O2,S1,,2,2024-05-11 10:00:00,d,completed
""",
    "order_items": f"""{ITEM_HEADER}
L1,O1,P1,2,$10,
L2,O1,P1,2,10.0,0
L3,O1,P9,1,6,1
L4,O2,P1,3,10,
L5,O1,P1,1,n/a,
""",
    "products": "product_id,product_name,category,base_price,is_active\nP1,Chai,Teas,10.00,true\n",
    "stores": "store_id,store_name,state,tenant_id\nS1,Corner,XA,T1\n",
}


class Event(NamedTuple):
    order_id: str = "O1"
    event_seq: int = 1
    op: str = "c"
    order_status: str | None = "completed"
    event_ts: str | None = "2024-05-09 10:00:00"
    store_id: str | None = "S1"
    customer_id: str | None = "C1"
    ingested_at: datetime = datetime(2024, 5, 9, 10)


class Item(NamedTuple):
    order_item_id: str = "L1"
    order_id: str = "O1"
    product_id: str | None = "P1"
    quantity: int | None = 1
    unit_price: str | None = "10.00"
    discount_amount: Decimal | None = None


class Product(NamedTuple):
    product_id: str = "P1"
    category: str | None = "Teas"
    is_active: bool | None = True
    product_name: str | None = "Chai"
    base_price: Decimal | None = None


class Store(NamedTuple):
    store_id: str = "S1"
    store_name: str | None = "Corner"
    state: str | None = "XA"
    tenant_id: str | None = "T1"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow source table from the named tuples above or plain tuples in column order."""
    schema = to_arrow_schema(SCHEMAS[table_name].toNullable())
    records = [
        row._asdict() if hasattr(row, "_asdict") else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), SCHEMAS[table_name].toNullable()
    )


def raw_tables(
    spark: SparkSession, events=(), items=(), products=(Product(),), stores=(Store(),)
) -> RawTables:
    return RawTables(
        *(
            make_dataframe(spark, name, rows)
            for name, rows in zip(SOURCES, (events, items, products, stores))
        )
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all source tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_exports(folder: Path, **overrides: str) -> str:
    """Write :data:`EXPORTS` to ``folder`` as CSV files, with optional per-table content overrides."""
    for name, text in (EXPORTS | overrides).items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def write_stream_file(folder: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Atomically add a Parquet file to a streaming source folder, so the stream never sees a partial file."""
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def write_landing_files(parent: Path, files: Iterable[tuple]) -> str:
    """Write each ``landing_files`` row as a file in the landing folder under ``parent``."""
    for name, feed, received_at, body in files:
        folder = parent / "landing" / feed
        folder.mkdir(parents=True, exist_ok=True)
        escaped_name = quote(name, safe="").replace(".", "%2E")
        (folder / f"{received_at:%Y%m%dT%H%M%S.%f}~{escaped_name}").write_bytes(
            body.encode()
        )
    return str(parent / "landing")


def random_split(rows: list[tuple], n_splits: int = 3) -> list[list[tuple]]:
    """Shuffle the rows with a fixed seed and split them into ``n_splits`` lists."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[start::n_splits] for start in range(n_splits)]


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return a multiset of rows for unordered comparison, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        table = (rows.select(*columns) if columns else rows).toArrow()
        rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(tuple(map(_comparable, row)) for row in rows)


def by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each ``key`` to its column value, or a tuple for multiple ``columns``. Keys must be unique."""
    rows = list(row_multiset(df, key, *columns).elements())
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def run_duckdb_query(folder: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the source tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    expected = run_duckdb_query(folder, query)
    assert result_df.columns == list(expected.columns)
    assert row_multiset(result_df) == row_multiset(expected.fetchall())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def max_operator_metric(
    df: DataFrame, operator: str, metric: str = "numOutputRows"
) -> int:
    """Execute ``df`` and return the maximum ``metric`` across physical plan nodes whose name contains ``operator``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, max_value = [execution.executedPlan()], 0
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if operator in node.nodeName() and node.metrics().contains(metric):
            max_value = max(max_value, node.metrics().apply(metric).value())
    return max_value


def stop(*_arguments, **_options):
    raise SimulatedCrash


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value
