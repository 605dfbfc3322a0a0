"""Helpers for reading and writing the input tables without Spark."""

import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from callyield.sources.tables import SCHEMAS

_SPLIT_TYPE = pa.struct(
    [
        ("feature", pa.string()),
        ("border", pa.float64()),
        ("categories", pa.list_(pa.string())),
    ]
)
_TREES_SCHEMA = pa.schema(
    [
        ("tree_id", pa.int64()),
        ("splits", pa.list_(_SPLIT_TYPE)),
        ("leaves", pa.list_(pa.float64())),
    ]
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(data_dir, files=1, **tables):
    """Append dict rows to each named table, split across ``files`` new Parquet files, and return the directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                rows[part::files], _get_arrow_schema(name)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name):
    """Read all rows of a table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_query(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query))


def _get_arrow_schema(name):
    if name == "model_trees":
        return _TREES_SCHEMA
    return pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
