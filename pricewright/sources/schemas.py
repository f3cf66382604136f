"""Input table schemas and the feature column lists shared by the models."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HOUSE_COLUMNS = (
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "latitude",
    "longitude",
)
# Model inputs for a sale: five house features and two date features.
HOUSE_INPUTS = ("med_inc", "ave_rooms", "ave_bedrms", "population", "ave_occup")
DATE_INPUTS = ("month", "day_of_year")
SALE_INPUTS = HOUSE_INPUTS + DATE_INPUTS

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_HOUSE = dict.fromkeys(HOUSE_COLUMNS, _DOUBLE)


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "housing_raw": _schema(record_id=_BIGINT, **_HOUSE, price=_DOUBLE),
    "house_data": _schema(house_id=_BIGINT, **_HOUSE),
    "house_sells": _schema(
        sale_id=_BIGINT,
        house_id=_BIGINT,
        sale_date=_DATE,
        price=_DOUBLE,
        recorded_at=_TIME,
    ),
    "house_updates": _schema(
        update_id=_BIGINT, house_id=_BIGINT, **_HOUSE, changed_at=_TIME
    ),
    "vacations": _schema(vacation_date=_DATE, is_vacation=BooleanType()),
    "score_requests": _schema(
        request_id=_BIGINT, start_date=_TEXT, end_date=_TEXT, model_stage=_TEXT
    ),
    "experiments": _schema(
        experiment_id=_BIGINT, experiment_name=_TEXT, created_at=_TIME
    ),
    "runs": _schema(
        run_id=_TEXT,
        experiment_id=_BIGINT,
        parent_run_id=_TEXT,
        init_run_id=_TEXT,
        run_status=_TEXT,
        started_at=_TIME,
        ended_at=_TIME,
    ),
    "run_params": _schema(run_id=_TEXT, param_name=_TEXT, param_value=_TEXT),
    "run_metrics": _schema(
        run_id=_TEXT,
        metric_name=_TEXT,
        epoch_no=_INT,
        metric_value=_DOUBLE,
        logged_at=_TIME,
    ),
    "run_models": _schema(
        run_id=_TEXT,
        features=ArrayType(_TEXT),
        layers=ArrayType(_INT),
        weights=ArrayType(_DOUBLE),
        means=ArrayType(_DOUBLE),
        stds=ArrayType(_DOUBLE),
    ),
    "model_registry": _schema(
        model_name=_TEXT,
        model_version=_BIGINT,
        model_stage=_TEXT,
        run_id=_TEXT,
        registered_at=_TIME,
    ),
}
