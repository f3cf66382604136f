"""Parsing and deduplication of raw run logs, which contain string values and late, duplicate or revised rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    lower,
    rtrim,
    shiftright,
    struct,
    trim,
    when,
)

from pricewright.functions.numbers import parse_number, to_bounded_int
from pricewright.learning.network import OPTIMIZERS
from pricewright.learning.search import WIDTH_RANGE
from pricewright.operators.joins import build_hot_key_filter, join_skewed
from pricewright.operators.ordering import add_running_minimum

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
RUNNING = "RUNNING"
SETTINGS = ("dense_l1", "dense_l2", "learning_rate", "optimizer")

# Epoch numbers are 32-bit, so a run has at most 2**16 slices of at most 2**16 epochs.
_EPOCH_SLICE_BITS = 16


def experiment_name() -> Column:
    """Normalize the experiment name by stripping trailing slashes, which are not significant."""
    return rtrim("experiment_name", lit("/"))


def with_experiment_name(
    runs: DataFrame, experiments: DataFrame, how: str = "left"
) -> DataFrame:
    names = experiments.select(
        "experiment_id", experiment_name().alias("experiment_name")
    )
    return join_skewed(runs, names, ["experiment_id"], how, spread_by=["run_id"])


def get_eval_results(run_params: DataFrame) -> DataFrame:
    """Return `run_id` and `eval_result` for runs that logged a numeric result."""
    return (
        run_params.filter(col("param_name") == "eval_result")
        .groupBy("run_id")
        .agg(F.min(parse_number(col("param_value"))).alias("eval_result"))
        .dropna()
    )


def parse_trials(runs: DataFrame, run_params: DataFrame) -> DataFrame:
    """Return child runs with their hyperparameters (`SETTINGS`), `trial_status` and `test_loss`.

    Hyperparameters that are missing or outside the search space are null. A trial is "ok", and has a
    `test_loss`, if it finished with a numeric result.
    """
    raw_value = col("param_value")
    numeric_value = col("number")
    normalized_value = lower(trim(raw_value))
    param_exprs = {
        "dense_l1": to_bounded_int(numeric_value, *WIDTH_RANGE),
        "dense_l2": to_bounded_int(numeric_value, *WIDTH_RANGE),
        "learning_rate": when(numeric_value > 0, numeric_value),
        "optimizer": coalesce(
            *(
                when(normalized_value.isin(str(i), name.lower()), i)
                for i, name in enumerate(OPTIMIZERS)
            )
        ),
        "eval_result": numeric_value,
    }
    params = (
        run_params.filter(col("param_name").isin(*param_exprs))
        .withColumn("number", parse_number(raw_value))
        .groupBy("run_id")
        .agg(
            *(
                F.min(when(col("param_name") == name, value)).alias(name)
                for name, value in param_exprs.items()
            )
        )
        .withColumn("optimizer", get(lit(list(OPTIMIZERS)), "optimizer"))
    )
    test_loss = when(col("run_status") == FINISHED, col("eval_result"))
    status = (
        when(col("run_status") == RUNNING, "running")
        .when(test_loss.isNotNull(), "ok")
        .otherwise("fail")
    )
    return (
        runs.filter(col("parent_run_id").isNotNull())
        .join(params, "run_id", "left")
        .select(
            *runs.columns,
            *SETTINGS,
            status.alias("trial_status"),
            test_loss.alias("test_loss"),
        )
    )


def summarize_runs(
    run_metrics: DataFrame,
    metric_names: Sequence[str],
    summarize: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Summarize the given metrics per run by calling `summarize(entries, partitioned_by_run)`.

    Regular runs are repartitioned by `run_id`, so one shuffle serves all later per-run aggregates and windows. Skewed
    runs would overload a task, so a second call passes them without repartitioning, to be reduced and sliced first.
    """
    entries = run_metrics.filter(col("metric_name").isin(*metric_names))
    is_hot = build_hot_key_filter(entries, "run_id")
    if is_hot is None:
        return summarize(entries.repartition("run_id"), True)
    non_skewed_summary = summarize(entries.filter(~is_hot).repartition("run_id"), True)
    return non_skewed_summary.unionByName(summarize(entries.filter(is_hot), False))


def pivot_epoch_metrics(
    run_metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Pivot the given metrics to one row per logged run and epoch, with `<name>` and `<name>_logged` columns for each.

    The latest entry is used even if its value is null. Timestamp ties resolve to the lowest value.
    """
    # Nulls sort first, so taking the max of the negated value selects the lowest non-null value.
    sort_key = struct("logged_at", (-col("metric_value")).alias("negated"))
    return (
        run_metrics.filter(col("metric_name").isin(*metric_names))
        .groupBy("run_id", "epoch_no")
        .agg(
            *(
                F.max(when(col("metric_name") == name, sort_key)).alias(name)
                for name in metric_names
            )
        )
        .select(
            "run_id",
            "epoch_no",
            *((-col(name).negated).alias(name) for name in metric_names),
            *(isnotnull(name).alias(f"{name}_logged") for name in metric_names),
        )
    )


def scan_epochs(
    epochs: DataFrame, value: Column, partitioned_by_run: bool = False
) -> DataFrame:
    """Apply `add_running_minimum` to each run's epochs. Unless `partitioned_by_run`, even skewed runs stay distributed."""
    slice_id = shiftright("epoch_no", _EPOCH_SLICE_BITS)
    return add_running_minimum(
        epochs,
        ["run_id"],
        ["epoch_no"],
        value,
        slice_id,
        gathered=partitioned_by_run,
        count_waits=True,
    )


def loss_curves(run_metrics: DataFrame, partitioned_by_run: bool = False) -> DataFrame:
    """Return each epoch's `loss`, `position` in its run, `improves` flag and number of epochs `waited` for an improvement.

    `lowest_so_far` holds the `loss` and `epoch_no` of the last epoch that improved.
    """
    entry = when(isnotnull("loss"), struct("loss", "epoch_no"))
    return scan_epochs(
        pivot_epoch_metrics(run_metrics, ["loss"]).drop("loss_logged"),
        entry,
        partitioned_by_run,
    )
