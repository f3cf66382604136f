"""Test helpers for building input tables, computing expected results without Spark and comparing outputs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.sources.schemas import HOUSE_COLUMNS, SALE_INPUTS, SCHEMAS
from pricewright.sources.workspace import DATABASES, Workspace
from pricewright.statements import with_shared_ctes
from pricewright.tracking.tracker import ADOPTED, LOG_BATCH, Tracker

NEW_YEAR = datetime(2021, 1, 1)


class Stop(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*_args, **_kwargs):
    raise Stop


def write_tables(folder: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder`, leaving unspecified tables empty."""
    for name in SCHEMAS:
        for part in range(files):
            append_input_file(folder, name, tables.get(name, [])[part::files])
    return str(folder)


def append_input_file(folder: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to an input table."""
    path = Path(folder) / f"{table}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def house(house_id: int | None, **values) -> dict:
    return {"house_id": house_id, **dict.fromkeys(HOUSE_COLUMNS, 1.0), **values}


def make_sale(sale_id: int, day: str | None, **values) -> dict:
    sale_date = day and date.fromisoformat(day)
    return {
        "sale_id": sale_id,
        "house_id": 1,
        "sale_date": sale_date,
        "price": 2.0,
        "recorded_at": NEW_YEAR,
        **values,
    }


def constant_model(run_id: str, price: float) -> dict:
    """Build a model record that predicts `price` for every sale with a valid `med_inc`."""
    return {
        "run_id": run_id,
        "features": ["med_inc"],
        "layers": [1, 1],
        "weights": [0.0, price],
    }


def income_model(run_id: str) -> dict:
    """Build a model record whose predicted price equals the house's `med_inc`."""
    return constant_model(run_id, 0.0) | {"weights": [1.0, 0.0]}


def version(
    model_version: int,
    stage: str,
    run_id: str,
    name: str = "housing",
    registered_at: datetime = NEW_YEAR,
) -> dict:
    keys = ("model_name", "model_version", "model_stage", "run_id", "registered_at")
    return dict(zip(keys, (name, model_version, stage, run_id, registered_at)))


def simulate_restart(workspace: Workspace) -> Workspace:
    """Drop the workspace's databases from the catalog and reopen it as a new Spark application would."""
    for database in DATABASES:
        workspace.spark.sql(
            f"DROP DATABASE IF EXISTS {workspace.database_name(database)} CASCADE"
        )
    return Workspace.open(workspace.spark, workspace.root, workspace.prefix)


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def duckdb_result(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(with_shared_ctes(query)).to_arrow_table()


def complete_sales(data_dir: str, start: str, end: str) -> pd.DataFrame:
    """Return distinct sales in the date range with non-null price and features, indexed by `sale_id`."""
    query = f"-- uses: sale_inputs\nFROM sale_inputs WHERE sale_date BETWEEN '{start}' AND '{end}'"
    sales = duckdb_result(data_dir, query).to_pandas().drop_duplicates()
    return (
        sales.dropna(subset=[*SALE_INPUTS, "price"]).set_index("sale_id").sort_index()
    )


def read_complete_records(data_dir: str) -> pd.DataFrame:
    records = duckdb_result(data_dir, "-- uses: records\nFROM records").to_pandas()
    return records.dropna().set_index("record_id").sort_index()


def to_indexed_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by the first column, which must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(df.columns[0], verify_integrity=True)
        .sort_index()
    )


def logged_runs(tracker: Tracker) -> pd.DataFrame:
    """Return runs logged by the workspace's own jobs, indexed by run ID, with one string column per parameter."""
    runs = tracker.table("runs").read().where(f"{LOG_BATCH} != '{ADOPTED}'")
    params = tracker.read("run_params").join(runs, "run_id", "semi").toPandas()
    return to_indexed_pandas(runs).join(
        params.pivot(index="run_id", columns="param_name", values="param_value")
    )


def mse(df: pd.DataFrame, prediction_col: str = "predicted_price") -> float:
    return ((df[prediction_col] - df.price) ** 2).mean(skipna=False)


def linear_mse(
    train_df: pd.DataFrame, test_df: pd.DataFrame, feature_cols: Sequence[str]
) -> float:
    """Fit a least-squares model on `train_df` and return its MSE on `test_df`."""
    x_train, x_test = (
        df[list(feature_cols)].assign(one=1).to_numpy(float)
        for df in (train_df, test_df)
    )
    return np.mean(
        (x_test @ np.linalg.lstsq(x_train, train_df.price)[0] - test_df.price) ** 2
    )


def reference_forward_pass(
    layers: Sequence[int], weights: Sequence[float], inputs: Sequence[float]
) -> float:
    """Compute a network's output for one row in pure Python, one unit at a time."""
    values, offset = list(inputs), 0
    for layer_index, (n_in, n_out) in enumerate(pairwise(layers)):
        activations = [max(value, 0) for value in values] if layer_index else values
        values = [
            sum(
                x * weights[offset + i * n_out + unit]
                for i, x in enumerate([*activations, 1])
            )
            for unit in range(n_out)
        ]
        offset += (n_in + 1) * n_out
    return values[0]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same rows in any order, comparing floats with a tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_key(row: dict) -> tuple:
        rounded = [
            math.inf if row[name] is None else round(row[name], 6)
            for name in float_cols
        ]
        return str([row[name] for name in exact_cols]), rounded

    for row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    ):
        assert all(
            row[name] == expected_row[name] for name in exact_cols
        ), f"{row} != {expected_row}"
        assert all(
            _is_close(row[name], expected_row[name]) for name in float_cols
        ), f"{row} != {expected_row}"


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
