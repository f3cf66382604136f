"""Tests that compare report output on a small synthetic dataset with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from pricewright.jobs import JOBS
from tests.support import (
    NEW_YEAR,
    assert_same_rows,
    constant_model,
    house,
    make_sale,
    version,
    write_tables,
)

FEBRUARY = date(2021, 2, 1)
MARCH = date(2021, 3, 1)
VACATION = date(2021, 12, 24)
YEAR_END = date(2021, 12, 31)


def may_datetime(day: int) -> datetime:
    return datetime(2021, 5, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    houses = [
        house(1, house_age=45, latitude=37.5),
        house(2, med_inc=3, house_age=5),
        house(3, med_inc=math.nan),
    ]
    houses += [house(4, med_inc=5), house(5)]
    training_sales = [
        (FEBRUARY, 1, 2),
        (MARCH, 2, 3),
        (MARCH, 3, 1),
        (FEBRUARY, None, 1),
    ]
    training_sales += [
        (FEBRUARY, 9, 1),
        (MARCH, 2, math.nan),
        (FEBRUARY, 1, None),
        (MARCH, 9, 1),
    ]
    sales = [
        make_sale(key, str(day), house_id=house_id, price=price)
        for key, (day, house_id, price) in enumerate(training_sales, 1)
    ]
    sales += [
        make_sale(
            9, str(VACATION), house_id=4, price=3, recorded_at=datetime(2021, 12, 25)
        )
    ] * 2
    sales += [
        make_sale(10, str(YEAR_END)),
        make_sale(11, None),
        make_sale(12, "2022-01-01"),
    ]
    records = [
        house(None, record_id=key, med_inc=key, price=2) for key in (6, 5, 4, 2, 1)
    ]

    trials = [
        ("t1", "FINISHED", None),
        ("t2", "FAILED", "t1"),
        ("t3", "FINISHED", "t2"),
        ("t4", "RUNNING", "gone"),
    ]
    runs = [
        {
            "run_id": "search",
            "experiment_id": 1,
            "run_status": "FINISHED",
            "started_at": may_datetime(1),
        }
    ]
    for day, (run_id, status, init_run_id) in enumerate(trials, 2):
        foreign_keys = {
            "parent_run_id": "search",
            "init_run_id": init_run_id,
            "experiment_id": 1 + (run_id == "t3"),
        }
        runs.append(
            {
                "run_id": run_id,
                "run_status": status,
                "started_at": may_datetime(day),
                **foreign_keys,
            }
        )
    params_by_run = {
        "t1": {"optimizer": "Adam", "learning_rate": "0.01", "eval_result": "0.5"},
        "t2": {"optimizer": "1", "learning_rate": "0.01", "eval_result": "0.1"},
        "t3": {
            "optimizer": " adam ",
            "learning_rate": "1e-2",
            "eval_result": "0.25",
            "dense_l1": "20.0",
        },
        "t4": {"dense_l2": "31"},
    }
    loss_curves = [
        ("t1", "loss", [5, 4, 4, 4, 4, 3], 2),
        ("t1", "val_loss", [6, 5, 7], 2),
    ]
    loss_curves += [("t2", "loss", [2], 3), ("t2", "loss", [math.nan], 9)]
    # This model predicts med_inc with its scaler applied, and 2 * med_inc + 1 without it.
    scaled_model = constant_model("t3", 0) | {
        "weights": [2.0, 1.0],
        "means": [1.0],
        "stds": [2.0],
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        house_data=houses,
        house_sells=sales,
        housing_raw=[*records, house(None, record_id=3, med_inc=math.inf)],
        vacations=[{"vacation_date": VACATION, "is_vacation": True}] * 2,
        experiments=[
            {
                "experiment_id": n,
                "experiment_name": "/a/"[: n + 1],
                "created_at": NEW_YEAR,
            }
            for n in (1, 2)
        ],
        runs=runs,
        run_params=[
            {"run_id": run_id, "param_name": name, "param_value": value}
            for run_id, params in params_by_run.items()
            for name, value in params.items()
        ],
        run_metrics=[
            {
                "run_id": run_id,
                "metric_name": name,
                "epoch_no": epoch,
                "metric_value": value,
                "logged_at": may_datetime(day),
            }
            for run_id, name, values, day in loss_curves
            for epoch, value in enumerate(values, 1)
        ],
        run_models=[constant_model("t1", 2.0), scaled_model],
        model_registry=[
            *(
                version(1, "Archived", "t1"),
                version(2, "Production", "t3"),
                version(3, "Staging", "gone"),
            ),
            version(2, "None", "t3", name="housing_tuned"),
        ],
    )


# Expected rows per job. For jobs in `ROW_FILTERS`, only the rows matching the filter are listed.
EXPECTED = {
    "load_source_records": [
        (3, False, ["med_inc", "price"]),
        *((key, True, []) for key in (1, 2, 4, 5, 6)),
    ],
    "validation_holdout": [
        (1, 1, "train"),
        (2, 2, "train"),
        (4, 3, "train"),
        (5, 4, "train"),
        (6, 5, "validation"),
    ],
    "score_source_by_version": [
        (3, None, None),
        *((key, 2, key) for key in (1, 2, 4, 5, 6)),
    ],
    "star_integrity_report": [
        ("unsold_house", 1, 5),
        *(
            (name, 1, 13)
            for name in ("null_house", "null_date", "outside_calendar", "repeated_sale")
        ),
        *((name, 2, 13) for name in ("unknown_house", "no_price", "vacation_fanout")),
    ],
    "store_sales_by_month": [
        ("2021-02", 4, 4, 0, FEBRUARY, FEBRUARY, 4),
        ("2021-03", 4, 4, 0, MARCH, MARCH, 5),
        ("2021-12", 3, 2, 2, VACATION, YEAR_END, 8),
        ("2022-01", 1, 1, 0, date(2022, 1, 1), date(2022, 1, 1), 2),
        ("unknown", 1, 1, 0, None, None, 2),
    ],
    "feature_key_violations": [
        *(
            ("house_sells", *key, 2, "repeated")
            for key in [(1, FEBRUARY), (2, MARCH), (4, VACATION)]
        ),
        *(
            ("house_sells", *key, 1, "null_key")
            for key in [(None, FEBRUARY), (1, None)]
        ),
        ("vacations", None, VACATION, 2, "repeated"),
    ],
    "preview_sales_window": [
        (4, 7, 1, FEBRUARY, None),
        (5, 2, 2, MARCH, 3),
        (8, 8, 9, MARCH, 1),
    ],
    "training_set": [
        (3, 1, 1, 1, 1, 3, 60, 3),
        (3, 1, 1, 1, 1, 3, 60, None),
        (None, 1, 1, 1, 1, 3, 60, 1),
        (None, None, None, None, None, 3, 60, 1),
    ],
    "lookup_all_features": [
        *[
            (
                9,
                4,
                VACATION,
                5,
                "0-5",
                1,
                1,
                1,
                1,
                "Metro",
                2021,
                12,
                24,
                4,
                358,
                True,
                3,
            )
        ]
        * 2,
        (11, 1, None, 1, "40+", 1, 1, 1, 1, "Downtown", *[None] * 6, 2),
    ],
    "lookup_coverage": [
        ("2021-02", "med_inc", 1, 1, 0, 2),
        ("2021-03", "med_inc", 0, 1, 1, 2),
        ("2021-12", "med_inc", 0, 0, 0, 3),
        ("2022-01", "month", 0, 1, 0, 0),
        ("unknown", "month", 1, 0, 0, 0),
    ],
    "screen_training_sales": [
        *[(1, "ok", 1), (2, "ok", 1), (3, "missing_feature", 1), (4, "null_house", 1)],
        *[
            (5, "unknown_house", 1),
            (6, "missing_label", 1),
            (7, "missing_label", 1),
            (8, "unknown_house", 1),
        ],
    ],
    "scaler_fit": [
        ("med_inc", 1, 4, 2, 1, 1),
        ("ave_rooms", 2, 5, 1, 0, 1),
        ("month", 6, 8, 2.5, 0.5, 0.5),
    ],
    "scaler_apply": [
        (1, "training", -1, 0, 0, 0, 0, -1, -1),
        (10, "scoring", -1, 0, 0, 0, 0, 19, (365 - 46) / 14),
    ],
    "input_drift": [
        (2, "med_inc", 2, -1, 0, 0),
        (3, "med_inc", 2, 1, 0, 0),
        (12, "med_inc", 3, 5 / 3, 32**0.5 / 3, 2),
    ],
    "evaluate_model": [
        ("training", 8, 2, 0.5, 0.5**0.5, 0.5, -1),
        ("later", 0, 0, None, None, None, None),
        ("scoring", 3, 3, 3, 3**0.5, 5 / 3, -12.5),
    ],
    "evaluate_model_versions": [
        (1, "Archived", 3, 2 / 3, 2 / 3, 1),
        (2, "Production", 3, 3, 5 / 3, 2),
        (3, "Staging", 0, None, None, None),
    ],
    "error_by_segment": [
        ("40+", "Downtown", False, 2, 2, -1, 1),
        ("5-20", "Metro", False, 1, 3, 0, 0),
        ("0-5", "Metro", True, 2, 3, 2, 4),
    ],
    "largest_errors": [
        (2, 1, 1, 1, 2, 1),
        (3, 1, 2, 2, 3, 3),
        (12, 1, 9, 4, 3, 5),
        (12, 2, 10, 1, 2, 1),
    ],
    "observed_vs_predicted": [(12, 20, 2, 3, 5), (8, 4, 1, 2, 1)],
    "unscaled_scoring_gap": [(VACATION, 2, 5, 11, 6, 6), (YEAR_END, 1, 1, 3, 2, 2)],
    "value_all_houses": [
        (key, YEAR_END, 2, price) for key, price in enumerate([1, 3, None, 5, 1], 1)
    ],
    "audit_registered_models": [
        ("housing", 1, "no_scaler", 2, False),
        ("housing", 2, "ok", 2, True),
        ("housing", 3, "no_model", None, True),
        ("housing_tuned", 2, "ok", 2, True),
    ],
    "latest_version_by_stage": [
        ("housing", "None", 0, None, None),
        ("housing", "Staging", 1, 3, "gone"),
        ("housing", "Production", 1, 2, "t3"),
    ],
    "trial_table": [
        ("t1", "search", None, None, 0.01, "Adam", "ok", 0.5),
        ("t2", "search", None, None, 0.01, "Adam", "fail", None),
        ("t3", "search", 20, None, 0.01, "Adam", "ok", 0.25),
        ("t4", "search", None, None, None, None, "running", None),
    ],
    "best_trial_per_search": [("search", 4, 2, "t3", 0.25, 20, None, 0.01, "Adam")],
    "search_progress": [
        ("search", 1, "t1", 0.5, 0.5, True),
        ("search", 2, "t2", None, 0.5, False),
        ("search", 3, "t3", 0.25, 0.25, True),
        ("search", 4, "t4", None, 0.25, False),
    ],
    "hyperparameter_effects": [("Adam", -5, 3, 1, 0.25, 0.375)],
    "experiment_leaderboard": [("/a", 1, "t3", 0.25, 2), ("/a", 2, "t1", 0.5, 2)],
    "loss_history": [("t1", 1, 5, 6, None, None), ("t2", 1, None, None, None, None)],
    "early_stop_points": [("t1", 6, 5, 2, 4, 1), ("t2", 1, None, None, None, 0)],
    "best_checkpoints": [("t1", 2, 2, 5, 4, 1)],
    "warm_start_lineage": [
        ("search", 0, "search", 0, 0, "fresh"),
        ("t1", 6, "t1", 0, 6, "fresh"),
        ("t2", 1, "t1", 1, 7, "fresh"),
        ("t3", 0, "t1", 2, 7, "fresh"),
        ("t4", 0, "t4", 0, 0, "lost"),
    ],
    "orphaned_run_rows": [
        ("runs", "init_run_id", 3, 1, 1),
        ("model_registry", "run_id", 4, 1, 1),
    ],
    "close_abandoned_runs": [
        ("search", "FINISHED", None, may_datetime(9), False),
        ("t4", "KILLED", *[may_datetime(5)] * 2, True),
    ],
}
ROW_FILTERS = {
    "preview_sales_window": "row_no IN (4, 5) OR row_no >= 8",
    "training_set": "month != 2",
    "lookup_all_features": "sale_id IN (9, 11)",
    "lookup_coverage": "feature = IF(yyyy_mm < '2022', 'med_inc', 'month')",
    "scaler_fit": "feature_no IN (1, 2, 6)",
    "scaler_apply": "sale_id IN (1, 10, 11, 12)",
    "input_drift": "feature = 'med_inc'",
    "latest_version_by_stage": "model_name = 'housing'",
    "loss_history": "epoch_no = 1",
    "orphaned_run_rows": "orphaned_rows > 0",
    "close_abandoned_runs": "run_id = 'search' OR was_closed",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).filter(ROW_FILTERS.get(name, "true"))
    assert_same_rows(
        result, pa.table(list(map(list, zip(*EXPECTED[name]))), result.columns)
    )
