"""Tests for scoring jobs: input validation, failure handling, idempotency and resumption."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from pricewright.errors import ModelUnavailableError, ParameterError
from pricewright.learning.model import Model
from pricewright.operators.upserts import KeyedTable
from pricewright.parameters import CALENDAR_YEAR
from pricewright.plans.backfill import (
    HISTORY_TABLE,
    backfill_months,
    backfill_predictions,
)
from pricewright.plans.evaluation import input_importance
from pricewright.plans.feature_tables import upsert_house_features
from pricewright.plans.inputs import HousingData
from pricewright.plans.revisions import merge_late_predictions, rescore_changed_houses
from pricewright.plans.score_requests import serve_score_requests
from pricewright.plans.scoring import PREDICTIONS_TABLE, score_all_stages, score_sales
from pricewright.plans.star_schema import calendar_dimension
from pricewright.sources.workspace import GOLD
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    constant_model,
    append_input_file,
    duckdb_result,
    house,
    income_model,
    local_path,
    reference_forward_pass,
    simulate_restart,
    make_sale,
    version,
    write_tables,
)


@pytest.fixture(scope="module")
def one_stage_dir(tmp_path_factory):
    """Input data where stage None predicts 3 from March on, the latest Staging version is corrupt, and Production is empty."""
    registered_in_march = {"registered_at": datetime(2021, 3, 1)}
    return write_tables(
        tmp_path_factory.mktemp("one_stage"),
        house_data=[house(1)],
        house_sells=[
            make_sale(1, "2021-03-01"),
            make_sale(2, "2021-03-02"),
            make_sale(3, "2021-12-31"),
            make_sale(4, "2021-01-01"),
        ],
        run_models=[
            constant_model("sound", 3.0),
            constant_model("damaged", 3.0) | {"weights": [1.0]},
        ],
        model_registry=[
            version(1, "Staging", "sound", **registered_in_march),
            version(2, "None", "sound", **registered_in_march),
            version(3, "Staging", "damaged", **registered_in_march),
        ],
        score_requests=[
            {"request_id": request_id, "model_stage": stage}
            for request_id, stage in enumerate([None, "Staging", "Production"])
        ],
    )


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"start": "2021-12-1"}, ParameterError),
        ({"end": "2021-11-30"}, ParameterError),
        ({"stage": "Archived"}, ParameterError),
        ({"stage": "Staging"}, ModelUnavailableError),
        ({"stage": "Production"}, ModelUnavailableError),
    ],
)
def test_scoring_rejects_invalid_options_before_writing(
    spark, one_stage_dir, workspace, options, error
):
    with pytest.raises(error):
        score_sales(spark, one_stage_dir, workspace=workspace, **options)
    assert not local_path(workspace.root).exists()


def test_failed_scoring_preserves_existing_predictions(
    spark, one_stage_dir, monkeypatch
):
    score_sales(spark, one_stage_dir)
    monkeypatch.setattr(
        Model, "predict", lambda *_: raise_error("the model broke").cast("double")
    )
    with pytest.raises(Exception, match="the model broke"):
        score_sales(spark, one_stage_dir, start="2021-01-01")
    assert to_indexed_pandas(
        spark.table(f"{GOLD}.{PREDICTIONS_TABLE}")
    ).predicted_price.to_dict() == {3: 3.0}


def test_unavailable_model_does_not_block_other_stages(spark, one_stage_dir):
    assert score_all_stages(spark, one_stage_dir).collect() == [
        (3, 2.0, 3.0, None, None, None)
    ]


def test_unavailable_model_does_not_block_other_requests(
    spark, one_stage_dir, workspace
):
    responses = to_indexed_pandas(
        serve_score_requests(spark, one_stage_dir, workspace=workspace)
    )
    predictions_df = workspace.table(GOLD, "requested_preds").read()
    assert list(responses.outcome) == ["ok", "no_model", "no_model"]
    assert predictions_df.select(
        "request_id", "sale_id", "predicted_price"
    ).collect() == [(0, 3, 3.0)]


def test_backfill_writes_only_pending_or_reprocessed_partitions(
    spark, one_stage_dir, workspace
):
    def list_history_files():
        return set(workspace.table(GOLD, HISTORY_TABLE).read().inputFiles())

    def get_partitions(paths):
        return {local_path(path).parent.name for path in paths}

    data = HousingData(spark, one_stage_dir)
    months = CALENDAR_YEAR.months()
    backfill_months(data, workspace, months[:3], months_per_pass=2)
    before_restart = list_history_files()
    result = backfill_predictions(
        spark, one_stage_dir, workspace=simulate_restart(workspace)
    ).drop("sale_date")
    assert sorted(result.collect()) == [
        (1, None, None),
        (2, 2, 3.0),
        (3, 2, 3.0),
        (4, None, None),
    ]
    assert get_partitions(before_restart ^ list_history_files()) == {"yyyy_mm=2021-12"}

    before_redo = list_history_files()
    backfill_months(data, workspace, [months[2]], redo=True)
    assert (
        get_partitions(before_redo - list_history_files())
        == get_partitions(list_history_files() - before_redo)
        == {"yyyy_mm=2021-03"}
    )


def test_merging_late_predictions_is_idempotent(spark, odd_dir, workspace):
    first_result = merge_late_predictions(spark, odd_dir, workspace=workspace).toArrow()
    assert_same_rows(
        merge_late_predictions(spark, odd_dir, workspace=simulate_restart(workspace)),
        first_result,
    )


def test_rescoring_replaces_only_affected_predictions(spark, odd_dir, workspace):
    rescored = to_indexed_pandas(
        rescore_changed_houses(spark, odd_dir, workspace=workspace)
    )
    query = "-- uses: scored_sales\nFROM scored_sales WHERE sale_date BETWEEN '2021-12-01' AND '2021-12-31'"
    original = (
        duckdb_result(odd_dir, query)
        .to_pandas()
        .set_index("sale_id")
        .predicted_price.to_dict()
    )
    stored = to_indexed_pandas(
        KeyedTable(workspace.table(GOLD, "current_preds")).read()
    ).predicted_price.to_dict()
    assert 0 < len(rescored) < len(stored)
    assert stored == pytest.approx(
        original | rescored.new_prediction.to_dict(), nan_ok=True
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feature_importance_matches_mean_ablation_mse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model = HousingData(spark, data_dir).production().model
    query = "-- uses: sale_inputs\nFROM sale_inputs WHERE sale_date BETWEEN '2021-07-01' AND '2021-12-31'"
    sales = duckdb_result(data_dir, query).to_pandas().dropna()
    scaled = (sales[list(model.features)] - model.scaler.means) / model.scaler.scales

    def compute_mse(inputs):
        predicted = [
            reference_forward_pass(model.layers, model.weights.tolist(), row)
            for row in inputs.to_numpy().tolist()
        ]
        return ((predicted - sales.price) ** 2).mean()

    result = to_indexed_pandas(input_importance(spark, data_dir))
    baseline_mse = compute_mse(scaled)
    for feature in model.features:
        ablated_mse = compute_mse(scaled.assign(**{feature: 0}))
        assert list(result.loc[feature]) == pytest.approx(
            [len(sales), baseline_mse, ablated_mse, ablated_mse - baseline_mse],
            abs=1e-9,
        )


def test_scoring_uses_latest_upserted_features(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path,
        house_data=[house(1, med_inc=1.0)],
        house_updates=[
            house(1, med_inc=4.0, update_id=1, changed_at=datetime(2021, 5, 1))
        ],
        house_sells=[make_sale(1, "2021-12-01")],
        run_models=[income_model("income")],
        model_registry=[version(1, "None", "income")],
    )
    outcomes = [
        upsert_house_features(spark, data_dir, workspace=workspace).first().outcome
        for _ in range(2)
    ]
    assert outcomes == ["updated", "unchanged"]
    assert (
        score_sales(spark, data_dir, workspace=workspace).first().predicted_price == 4
    )
    assert (
        score_all_stages(spark, data_dir, workspace=workspace).first().none_prediction
        == 4
    )
    assert score_sales(spark, data_dir).first().predicted_price == 1


@pytest.fixture
def income_dir(tmp_path):
    """Input data with 50 houses, one sale per house, and a Production model whose prediction equals `med_inc`."""
    return write_tables(
        tmp_path,
        house_data=[house(house_id) for house_id in range(50)],
        house_sells=[
            make_sale(house_id, "2021-12-01", house_id=house_id)
            for house_id in range(50)
        ],
        run_models=[income_model("income")],
        model_registry=[version(1, "Production", "income")],
    )


def test_rescoring_writes_only_changes_since_last_run(spark, income_dir, workspace):
    def update_and_rescore(house_ids, income):
        update_fields = {
            "med_inc": income,
            "update_id": income,
            "changed_at": datetime(2021, 5, 1),
        }
        append_input_file(
            income_dir,
            "house_updates",
            [house(house_id, **update_fields) for house_id in house_ids],
        )
        return sorted(
            rescore_changed_houses(spark, income_dir, workspace=workspace).collect()
        )

    gold_table = workspace.table(GOLD, "current_preds")
    assert update_and_rescore(range(30), 2) == [
        (house_id, house_id, 1, 2) for house_id in range(30)
    ]
    previous_files = set(gold_table.read().inputFiles())
    append_input_file(
        income_dir, "house_sells", [make_sale(50, "2021-12-02", house_id=40)]
    )
    assert update_and_rescore([29, 30], 3) == [(29, 29, 2, 3), (30, 30, 1, 3)]
    assert (
        previous_files < set(gold_table.read().inputFiles())
        and gold_table.read().count() == 50 + 30 + 1 + 2
    )


def test_backfill_restarts_when_source_sales_change(spark, income_dir, workspace):
    assert backfill_predictions(spark, income_dir, workspace=workspace).count() == 50
    append_input_file(income_dir, "house_sells", [make_sale(50, "2021-12-02")])
    assert backfill_predictions(spark, income_dir, workspace=workspace).count() == 51


def test_extended_calendar_provides_date_features_for_later_sales(
    spark, income_dir, workspace
):
    def score_2022_sale():
        date_range = {"start": "2022-01-01", "end": "2022-12-31"}
        return score_sales(
            spark, income_dir, stage="Production", workspace=workspace, **date_range
        ).first()

    append_input_file(income_dir, "house_sells", [make_sale(50, "2022-02-01")])
    assert score_2022_sale().day_of_year is None
    calendar_dimension(spark, income_dir, workspace=workspace)
    assert score_2022_sale().day_of_year == 32
