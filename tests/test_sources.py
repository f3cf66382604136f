"""Tests for reading input files, materializing intermediate results and writing tables."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from pricewright.errors import ParameterError, SchemaError, StorageError
from pricewright.sources.files import read_validated_table
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.sources.scratch import materialize, materialized, get_shared_folder
from pricewright.sources.workspace import GOLD, SILVER, Workspace
from tests.support import Stop, append_input_file, local_path, simulate_restart, stop

RECORD = {"record_id": 1, **dict.fromkeys(HOUSE_COLUMNS, 1.0), "price": 2.0}


def ids(df):
    return sorted(row.id for row in df.collect())


def get_input_files(df):
    return [local_path(file) for file in df.inputFiles()]


@pytest.mark.parametrize(
    "faulty",
    [
        {name: value for name, value in RECORD.items() if name != "price"},
        RECORD | {"price": "2"},
    ],
    ids=["missing column", "wrong type"],
)
def test_single_invalid_file_fails_schema_validation(spark, tmp_path, faulty):
    append_input_file(tmp_path, "housing_raw", [RECORD])
    pq.write_table(
        pa.Table.from_pylist([faulty]),
        tmp_path / "housing_raw.parquet" / "late +part.parquet",
    )
    with pytest.raises(SchemaError):
        read_validated_table(spark, tmp_path, "housing_raw")


def test_all_null_column_is_not_treated_as_missing(spark, tmp_path):
    append_input_file(tmp_path, "housing_raw", [RECORD | {"price": None}])
    assert read_validated_table(spark, tmp_path, "housing_raw").first().price is None


def test_schema_error_identifies_invalid_file_among_files_with_null_columns(
    spark, tmp_path
):
    append_input_file(
        tmp_path, "housing_raw", [RECORD | {"price": None, "latitude": None}]
    )
    table_dir = tmp_path / "housing_raw.parquet"
    table_with_nulls = pq.read_table(table_dir)
    for index in range(40):
        pq.write_table(table_with_nulls, table_dir / f"sound-{index}.parquet")
    pq.write_table(
        table_with_nulls.drop_columns("price"), table_dir / "late part.parquet"
    )
    with pytest.raises(
        SchemaError, match=r"late part\.parquet: price should be double but is missing$"
    ):
        read_validated_table(spark, tmp_path, "housing_raw")


@pytest.mark.parametrize("table", ["house_sells", "vacations", "run_models"])
def test_schema_validation_covers_all_column_types(spark, small_dir, tmp_path, table):
    valid_table = pq.read_table(f"{small_dir}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    pq.write_table(valid_table, table_dir / "sound.parquet")
    assert read_validated_table(spark, tmp_path, table).count() == len(valid_table)

    pq.write_table(pa.table({"unrelated": [1]}), table_dir / "faulty.parquet")
    with pytest.raises(SchemaError) as exc_info:
        read_validated_table(spark, tmp_path, table)
    assert str(exc_info.value).count("is missing") == valid_table.num_columns


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in get_input_files(materialize(spark.range(3)))
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        files = get_input_files(df)
        assert ids(df) == [0, 1, 2]
    assert files and not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_replace_leaves_table_unchanged_on_write_or_validation_failure(
    spark, workspace
):
    table = workspace.table(GOLD, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(5, numPartitions=1).select((1 / col("id")).alias("id"))
        )
    with pytest.raises(Stop):
        table.replace(spark.range(5), check=stop)
    assert (
        ids(table.read())
        == ids(simulate_restart(workspace).table(GOLD, "numbers").read())
        == [0, 1]
    )


def test_table_can_be_rewritten_from_itself(spark, workspace):
    table = workspace.table(GOLD, "numbers")
    original_df = table.replace(
        spark.range(2).withColumn("part", lit("a")),
        ["part"],
        "It's \\ mine",
        {"owner": "o'm"},
    )
    original_files = get_input_files(original_df)
    properties = table.properties()
    for _ in range(2):
        table.rewrite(table.read().withColumn("id", col("id") + 10))

    assert ids(table.read()) == [20, 21]
    assert (table.description(), table.properties(), properties["owner"]) == (
        "It's \\ mine",
        properties,
        "o'm",
    )
    assert {file.parent.name for file in get_input_files(table.read())} == {"part=a"}
    assert not any(file.exists() for file in original_files)


def test_workspace_restores_catalog_after_restart(spark, workspace):
    df = spark.range(4).withColumn("part", col("id") % 2)
    workspace.table(GOLD, "kept").replace(spark.range(9))
    workspace.table(GOLD, "kept").replace(df.filter("part = 0"), ["part"], "Kept")
    workspace.table(GOLD, "kept").append(df.filter("part = 1"))
    workspace.table(GOLD, "dropped").replace(df)
    workspace.table(GOLD, "dropped").drop()

    reopened = simulate_restart(workspace)
    assert reopened.table_names(GOLD) == ["kept"]
    assert ids(reopened.table(GOLD, "kept").read()) == [0, 1, 2, 3]
    assert reopened.table(GOLD, "kept").description() == "Kept"


def test_workspaces_cannot_share_databases(spark, tmp_path):
    workspace_root = tmp_path / "my work é"
    Workspace.open(spark, workspace_root, "shared_").table(GOLD, "numbers").replace(
        spark.range(1)
    )
    assert ids(
        simulate_restart(Workspace.open(spark, workspace_root, "shared_"))
        .table(GOLD, "numbers")
        .read()
    ) == [0]
    with pytest.raises(StorageError, match="another workspace"):
        Workspace.open(spark, tmp_path / "other", "shared_")


def test_database_with_unrelated_files_is_not_dropped(spark, workspace, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    spark.sql(f"CREATE DATABASE {workspace.database_name(GOLD)} LOCATION '{tmp_path}'")
    with pytest.raises(StorageError):
        workspace.drop_database(GOLD)
    assert (tmp_path / "notes.txt").exists()


def test_drop_database_deletes_only_files_from_current_application(spark, workspace):
    previous_app_files = get_input_files(
        workspace.table(SILVER, "old").replace(spark.range(1))
    )
    reopened = simulate_restart(workspace)
    current_app_files = get_input_files(
        reopened.table(SILVER, "new").replace(spark.range(1))
    )
    reopened.drop_database(SILVER)

    assert not simulate_restart(reopened).has_database(SILVER)
    assert all(file.exists() for file in previous_app_files)
    assert not any(file.exists() for file in current_app_files)


def test_managed_table_cannot_be_replaced_or_dropped(spark, workspace):
    table = workspace.table(GOLD, "theirs")
    workspace.create_database(GOLD)
    spark.range(1).write.saveAsTable(table.name)
    with pytest.raises(StorageError):
        table.replace(spark.range(2))
    with pytest.raises(StorageError):
        workspace.drop_database(GOLD)
    assert ids(table.read()) == [0]


def test_rejects_sql_injection_in_table_name(workspace):
    with pytest.raises(ParameterError):
        workspace.table(GOLD, "x; DROP TABLE y")
