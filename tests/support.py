"""Helpers for building small input tables and comparing results."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from casetide.sources.inputs import SCHEMAS
from casetide.specification import build_statement

BOM = "\N{BYTE ORDER MARK}"
WEATHER_HEADER = "Data Medicao;Rain (mm);Temp. (°C);Humidity (pct);Wind (m/s)"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in fields])
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(directory: Path, contents: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def make_delivered_file(file_name: str, content: str, day: int = 1) -> dict:
    return {
        "file_name": file_name,
        "received_at": datetime(2025, 1, day),
        "content": content,
    }


def expected(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(build_statement(name)).to_arrow_table()


def assert_frames_equal(actual_df: DataFrame, reference: pa.Table | DataFrame) -> None:
    """Assert equal schemas and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
    reference = reference.toArrow() if isinstance(reference, DataFrame) else reference
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in reference.columns
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        reference.sort_by(sort_keys).to_pandas(),
        rtol=1e-9,
        atol=1e-9,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    df = df.select(*columns) if columns else df
    tuples = map(tuple, df.collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def read_csv_stage(stage_dir: Path, sep: str = ";") -> pd.DataFrame:
    parts = sorted(stage_dir.glob("*.csv"))
    return pd.concat(
        [pd.read_csv(part, sep=sep, dtype={"municipality": str}) for part in parts]
    )


def spearman(x: pd.Series, y: pd.Series) -> float:
    return np.corrcoef(x.rank(), y.rank())[0, 1]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate a killed job by failing the nth call to ``function``, and assert the block raises."""
    original = getattr(owner, function)
    call_counter = iter(range(1, 10_000))

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, function, fail_on_nth_call), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
