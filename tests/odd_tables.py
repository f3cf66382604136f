"""Small synthetic input tables covering schema-valid edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from random import Random

from pricewright.sources.schemas import HOUSE_COLUMNS, SALE_INPUTS
from tests.support import NEW_YEAR, version

NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
HOUSE_IDS = (-3, 0, *range(2, 60, 2), 2**53 + 1)
HOT_HOUSE_ID = 2
EDGE_AGES = (-1, -0.0, 0, 4.99, 5, 19.999, 20, 39.9, 40, 900)
EDGE_LATITUDES = (36.99, 37, 37.5, 38, 38.001, -37.5)
EDGE_DAYS = "1970-01-01 2020-12-31 2021-01-01 2021-01-05 2021-01-06 2021-06-30 2021-07-01 2021-11-30 2021-12-01"
EDGE_BOOKINGS = "2021-06-30T23:59:59.999999 2021-07-01 2021-12-01 2021-12-25 2021-12-31T23:59:59.999999 2022-01-01"

INVALID_NUMBER_STRINGS = (
    None,
    "",
    " ",
    "nan",
    "inf",
    "-Infinity",
    "0,41",
    "None",
    "1d",
    "0x10",
    "1e999",
    "1e",
    ".",
    "7\n",
    "٣",
)
PARAMETER_TEXTS = {
    "dense_l1": ("10", "20.0", " 30 ", "2e1", "+15.", "9", "31", "20.5", "1e30"),
    "dense_l2": ("10", "12", "25", "30.000", "-20"),
    "learning_rate": ("0.01", "1.2e-02", ".5", "1", "7.5", "0", "-0.1"),
    "optimizer": ("Adam", "adam ", " ADADELTA", "0", "1", "1.0", "2", "SGD"),
    "eval_result": ("0.25", "0.25", "2.5E-1", " 0.5", "0.75", "-1", "0", "3"),
    "Eval_Result": ("0.001",),
}
EXPERIMENT_NAMES = (
    "/Shared/housing",
    "/Shared/housing//",
    "/Shared/Housing/",
    "/é/housing ",
    "plain",
    "///",
    "/a//b/",
)
RAW_REQUESTS = (
    (None, None, None),
    (None, None, "Production"),
    (None, None, "Production"),
    ("2021-06-30", "2021-07-01", "Staging"),
    ("0001-01-01", "9999-12-31", "None"),
    ("1969-12-31", "1970-01-01", "Production"),
    ("2030-01-01", "2030-01-01", None),
    ("2020-02-29", None, "Staging"),
    ("2021-02-29", None, None),
    ("2021-1-5", None, None),
    (" 2021-12-01", None, None),
    (None, "2021-12-31\n", None),
    (None, "2021-12-31 00:00", "nonsense"),
    ("2021-12-01' OR '1'='1", None, None),
    ("", "", ""),
    ("2021-12-02", "2021-12-01", "nonsense"),
    (None, None, "production"),
    (None, None, "Archived"),
)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    houses = [
        {"house_id": house_id, **_random_measurements(rng)} for house_id in HOUSE_IDS
    ]
    runs = _make_runs(rng)
    run_ids = [run["run_id"] for run in runs] + ["purged"]
    vacations = [
        "2021-01-06",
        "2021-07-01",
        "2021-07-01",
        "2021-07-01",
        "2021-12-31",
        "2020-12-31",
        "2020-12-31",
    ]
    tables = {
        "housing_raw": [
            {
                "record_id": record_id,
                **_random_measurements(rng),
                "price": _random_number(rng),
            }
            for record_id in (-7, 2**62, *rng.sample(range(1000), 120))
        ],
        "house_data": houses,
        "house_sells": _sales(rng),
        "house_updates": _make_updates(rng, houses),
        "vacations": [
            {"vacation_date": date.fromisoformat(day), "is_vacation": True}
            for day in vacations
        ],
        "score_requests": [
            {
                "request_id": request_id,
                "start_date": start,
                "end_date": end,
                "model_stage": stage,
            }
            for request_id, (start, end, stage) in enumerate(RAW_REQUESTS, start=-1)
        ],
        "experiments": [
            {
                "experiment_id": experiment_id,
                "experiment_name": name,
                "created_at": _random_timestamp(rng),
            }
            for experiment_id, name in enumerate(EXPERIMENT_NAMES)
        ],
        "runs": runs,
        "run_params": _make_params(rng, run_ids),
        "run_metrics": _make_metrics(rng, run_ids),
        "run_models": _make_models(rng),
        "model_registry": _make_registry(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_number(rng: Random, choices: tuple[float, ...] = ()) -> float | None:
    if rng.random() < 0.04:
        return rng.choice(NULL_AND_NON_FINITE_VALUES)
    return float(rng.choice(choices)) if choices else round(rng.uniform(-1, 6), 2)


def _random_measurements(rng: Random) -> dict[str, float | None]:
    edge_values = {
        "house_age": EDGE_AGES,
        "latitude": EDGE_LATITUDES,
        "ave_bedrms": (0.1,),
    }
    return {
        name: _random_number(rng, edge_values.get(name, ())) for name in HOUSE_COLUMNS
    }


def _random_timestamp(rng: Random) -> datetime:
    """Sample from a small set of timestamps so that ties are common."""
    return NEW_YEAR + timedelta(
        days=72 * rng.randrange(3), hours=2.5, microseconds=rng.randrange(2)
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates and skew the data by repeating the first row to fill a third of the result."""
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) * 3 // 5)


def _sales(rng: Random) -> list[dict]:
    edge_dates = [
        None,
        date(2021, 12, 31),
        date(2022, 1, 1),
        *map(date.fromisoformat, EDGE_DAYS.split()),
    ]
    sales = []
    for sale_id in (2**60, -1, *range(0, 1200, 3)):
        random_date = date(
            2021, rng.choice([1, 2, 3, 5, 6, 7, 10, 11, 12, 12]), rng.randint(1, 28)
        )
        recorded_at = datetime.combine(random_date, time(23, 59)) + timedelta(
            days=rng.choice([-2, 0, 0, 40])
        )
        sales.append(
            {
                "sale_id": sale_id,
                "house_id": rng.choice(
                    [
                        HOT_HOUSE_ID,
                        *rng.choices([None, 1, *HOUSE_IDS[:-4], HOUSE_IDS[-1]], k=2),
                    ]
                ),
                "sale_date": rng.choice(
                    [random_date, random_date, rng.choice(edge_dates)]
                ),
                "price": _random_number(rng, rng.choice([(), (0, 2.5)])),
                "recorded_at": rng.choice(
                    [
                        recorded_at,
                        datetime.fromisoformat(rng.choice(EDGE_BOOKINGS.split())),
                    ]
                ),
            }
        )
    return _with_duplicates(rng, sales)


def _make_updates(rng: Random, houses: list[dict]) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(500), 70):
        original = rng.choice(houses)
        changes = [
            {},
            {"house_age": 3.0},
            {"med_inc": math.nan},
            _random_measurements(rng),
            dict.fromkeys(HOUSE_COLUMNS),
        ]
        house_id = rng.choice(
            [original["house_id"], rng.choice([None, 1, 999, HOT_HOUSE_ID])]
        )
        metadata = {
            "update_id": update_id,
            "house_id": house_id,
            "changed_at": _random_timestamp(rng),
        }
        updates.append(original | rng.choice(changes) | metadata)
    return _with_duplicates(rng, updates)


def _make_runs(rng: Random) -> list[dict]:
    long_chain = {index: f"run{index - 1}" for index in range(21, 45)}
    cycles = {50: "run50", 51: "run52", 52: "run53", 53: "run51", 54: "run53"}
    init_run_ids = {**long_chain, 20: None, **cycles}
    return [
        {
            "run_id": f"run{index}",
            "experiment_id": rng.randrange(len(EXPERIMENT_NAMES) + 1),
            "parent_run_id": rng.choice(
                [None, "run0", "run0", "run1", "purged", f"run{index}"]
            ),
            "init_run_id": init_run_ids.get(
                index, rng.choice([None, None, "purged", f"run{rng.randrange(90)}"])
            ),
            "run_status": rng.choice(
                ["FINISHED"] * 6 + ["FAILED", "KILLED", "RUNNING"]
            ),
            "started_at": _random_timestamp(rng),
            "ended_at": rng.choice([None, _random_timestamp(rng)]),
        }
        for index in range(90)
    ]


def _make_params(rng: Random, run_ids: list[str]) -> list[dict]:
    params = [
        {
            "run_id": run_id,
            "param_name": name,
            "param_value": rng.choice(
                rng.choice([raw_values] * 4 + [INVALID_NUMBER_STRINGS])
            ),
        }
        for run_id in run_ids
        for name, raw_values in PARAMETER_TEXTS.items()
        if rng.random() < 0.9
    ]
    return _with_duplicates(rng, params)


def _make_metrics(rng: Random, run_ids: list[str]) -> list[dict]:
    epochs = (-(2**31), -1, 0, *range(1, 9), 65_535, 65_536, 65_537, 200_000, 2**31 - 1)
    metrics = [
        {
            "run_id": run_id,
            "metric_name": rng.choice(
                ["loss"] * 3 + ["val_loss"] * 3 + ["mse", "val_mse", "Loss"]
            ),
            "epoch_no": rng.choice(epochs),
            "metric_value": rng.choice(
                [*NULL_AND_NON_FINITE_VALUES, -1.0, 0.0, -0.0, *map(float, range(1, 9))]
            ),
            "logged_at": _random_timestamp(rng),
        }
        for run_id in run_ids
        for _ in range(rng.choice([0, 2, 12, 50]))
    ]
    return _with_duplicates(rng, metrics)


def _make_models(rng: Random) -> list[dict]:
    def make_network(
        features: tuple[str, ...] = SALE_INPUTS,
        hidden: tuple[int, ...] = (4, 3),
        **overrides,
    ) -> dict:
        layers = [len(features), *hidden, 1]
        return {
            "features": rng.sample(features, len(features)),
            "layers": layers,
            "weights": [
                rng.uniform(-0.6, 1)
                for n_in, n_out in pairwise(layers)
                for _ in range((n_in + 1) * n_out)
            ],
            "means": [rng.uniform(0, 3) for _ in features],
            "stds": [rng.choice([0.0, 0.5, -2.0, 90.0]) for _ in features],
            **overrides,
        }

    models = [
        make_network(),
        make_network(hidden=()),
        make_network(("month", "day_of_year"), hidden=(2, 2, 2), means=None),
        make_network(stds=None),
        make_network(HOUSE_COLUMNS),
        make_network(("med_inc", "garden")),
        make_network(("med_inc", None)),
        make_network(weights=[1.0]),
        make_network(means=[0.0]),
        make_network(stds=[]),
        make_network(stds=[math.inf] * 7),
        make_network(("month",), (), weights=[1.0, math.nan]),
        make_network(("month",), (), weights=[1.0, None]),
        make_network(("month",), (0,)),
        make_network(layers=[]),
        make_network(layers=[7, None, 1]),
        make_network(layers=[7, 2**31 - 1, 2**31 - 1, 1]),
        make_network(("month",), layers=[1], weights=[]),
        make_network(("month",), layers=[1, 2], weights=[1.0] * 4),
        *(make_network() for _ in range(25)),
    ]
    return [
        {"run_id": f"run{index}", **model} for index, model in enumerate(models)
    ] + [make_network(run_id="purged")]


def _make_registry() -> list[dict]:
    return [
        version(1, "Archived", "run19", registered_at=datetime(2021, 1, 5, 23, 59, 59)),
        version(2, "Production", "run3", registered_at=datetime(2021, 8, 1)),
        version(3, "None", "purged", registered_at=datetime(2021, 6, 30)),
        version(9, "Staging", "run2", registered_at=datetime(2021, 10, 14, 12)),
        version(10, "Production", "run0", registered_at=datetime(2021, 12, 5)),
        version(11, "None", "run1", registered_at=datetime(2022, 3, 1)),
        *(version(index + 10, "Archived", f"run{index}") for index in range(4, 19)),
        version(40, "Archived", "run89"),
        version(2, "Archived", "run4", "housing_tuned"),
        version(3, "None", "run7", "housing_tuned"),
        version(99, "Production", "run3", "Housing"),
        version(99, "production", "run3", "housing "),
    ]
