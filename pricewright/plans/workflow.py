"""Resumable end-to-end pipeline from source records to saved predictions."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewright.errors import ParameterError
from pricewright.learning.training import NetworkSettings, Schedule, fit_network
from pricewright.operators.features import FeatureStore, attach_features
from pricewright.parameters import (
    PRE_SCORING_WINDOW,
    DEFAULT_SEED,
    EXPERIMENT,
    SALE_MODEL,
    SCORING_WINDOW,
    UNSTAGED,
    DateWindow,
    check_stage,
)
from pricewright.plans.feature_definitions import (
    DATE_TABLE,
    HOUSE_TABLE,
    SALE_INPUT_LOOKUPS,
    date_feature_table,
    house_feature_table,
    save_feature_tables,
)
from pricewright.plans.inputs import CALENDAR_TABLE, HousingData
from pricewright.plans.priced_rows import LabeledDataset, build_fit_params
from pricewright.plans.scoring import PREDICTIONS_TABLE, publish_predictions
from pricewright.plans.star_schema import save_star_schema
from pricewright.sources.files import fingerprint, read_table
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import FEATURE_STORE, GOLD, SILVER, Workspace
from pricewright.tracking.milestones import Milestones
from pricewright.tracking.tracker import Run, Tracker

log = logging.getLogger(__name__)

# Tables overwritten by each stage. A stage counts as complete only while their table IDs match the ones it recorded.
STAGE_OUTPUTS = {
    "prepare": [
        (SILVER, name)
        for name in ("house_data", CALENDAR_TABLE, "vacations", "house_sells")
    ],
    "features": [(FEATURE_STORE, HOUSE_TABLE), (FEATURE_STORE, DATE_TABLE)],
    "score": [(GOLD, PREDICTIONS_TABLE)],
}


def source_to_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    training_window: DateWindow = PRE_SCORING_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    stage: str = UNSTAGED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    job_name: str = "housing",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Prepare, build features, train, register and score; return every house with its prediction, if any.

    In a persistent workspace, rerunning with the same records and settings resumes after the last
    completed stage. Changing the records, settings or `job_name` starts a new job.
    """
    config = WorkflowSettings(
        job_name,
        seed,
        training_window,
        scoring_window,
        check_stage(stage),
        settings,
        schedule,
    )
    # The input registry's models were trained on different houses, so the job starts its own registry.
    tracker = HousingData(spark, data_dir, workspace).tracker(but=["model_registry"])
    records = read_table(spark, data_dir, "housing_raw")
    return Workflow(
        records, workspace or Workspace.standard(spark), tracker, config
    ).predictions()


@dataclass(frozen=True)
class WorkflowSettings:
    """Settings that, together with the source records, identify a job. A run with the same values resumes it."""

    job_name: str = "housing"
    seed: int = DEFAULT_SEED
    training_window: DateWindow = PRE_SCORING_WINDOW
    scoring_window: DateWindow = SCORING_WINDOW
    stage: str = UNSTAGED
    network: NetworkSettings = NetworkSettings()
    schedule: Schedule = Schedule()


class Workflow:
    """Runs the pipeline stages. Each passes data downstream through saved tables and one recorded result."""

    def __init__(
        self,
        records: DataFrame,
        workspace: Workspace,
        tracker: Tracker,
        settings: WorkflowSettings,
    ):
        self.records = records
        self.workspace = workspace
        self.tracker = tracker
        self.settings = settings
        self.milestones = Milestones(
            tracker.workspace, f"{settings} on {fingerprint(records)}"
        )
        self.results: dict[str, str | None] = {}

    def predictions(self) -> DataFrame:
        """Run the remaining stages and return every house with its sale, prediction and model version."""
        version = lit(int(self.run()["score"])).cast("bigint")
        predictions = (
            self.workspace.table(GOLD, PREDICTIONS_TABLE)
            .read()
            .select("house_id", "predicted_price")
        )
        sales = self._silver("house_sells").select("house_id", "sale_date", "price")
        return sales.join(predictions, "house_id", "left").withColumn(
            "model_version", version
        )

    def run(self, stop_after: str = "score") -> dict[str, str | None]:
        """Run pending stages up to and including `stop_after`, and return the results of the completed stages."""
        stages = {
            "prepare": self._prepare,
            "features": self._build_features,
            "train": self._train,
            "register": self._register,
            "score": self._score,
        }
        if stop_after not in stages:
            raise ParameterError(
                f"the stages are {', '.join(stages)}, not {stop_after!r}"
            )
        saved_states, self.results = self.milestones.reached(), {}
        for name, run_stage in stages.items():
            saved_state = json.loads(saved_states.get(name, "{}"))
            self.results[name] = saved_state.get("results", {}).get(name)
            if saved_state != self._state_after(name):
                log.info("running stage %s", name)
                self.results[name] = run_stage()
                self.milestones.record(name, result=json.dumps(self._state_after(name)))
            if name == stop_after:
                break
        return self.results

    def _state_after(self, stage: str) -> dict:
        """Return the milestone state for `stage`: the results so far and the IDs of its output tables."""
        tables = (
            self.workspace.table(*table_ref)
            for table_ref in STAGE_OUTPUTS.get(stage, ())
        )
        table_ids = [
            table.properties()["table_id"] if table.exists() else None
            for table in tables
        ]
        return {"results": self.results, "tables": table_ids}

    def _prepare(self) -> str:
        """Save the star schema and return the training run ID, so an interrupted fit can find its checkpoints."""
        save_star_schema(self.records, self.workspace, self.settings.seed)
        return uuid4().hex

    def _build_features(self) -> None:
        date_features = date_feature_table(
            self._silver(CALENDAR_TABLE), self._silver("vacations")
        )
        save_feature_tables(
            self.workspace,
            house_feature_table(self._silver("house_data")),
            date_features,
        )

    def _train(self) -> None:
        run_id = self.results["prepare"]
        seed = self.settings.seed
        window = self.settings.training_window
        network = self.settings.network
        schedule = self.settings.schedule
        if self.tracker.has_finished(run_id):
            return
        params = build_fit_params(network, schedule, window=window, seed=seed)
        run = Run(self.tracker.experiment(EXPERIMENT), params, run_id=run_id)
        training_set = attach_features(
            self._sales(window), self._features(), SALE_INPUT_LOOKUPS
        )
        with (
            materialized(
                training_set.select("sale_id", *SALE_INPUTS, "price")
            ) as sales,
            LabeledDataset.prepare(sales, "sale_id", SALE_INPUTS, [], seed).sharded(
                schedule.shard_rows
            ) as examples,
            self.tracker.running(run) as run_log,
        ):
            learner = network.new_learner(len(SALE_INPUTS), seed)
            checkpoints = self.tracker.checkpoints(run_id)
            fit = fit_network(
                examples,
                learner,
                seed,
                schedule,
                checkpoints=checkpoints,
                on_epoch=run_log.add_epoch,
            )
            run.model = fit.model

    def _register(self) -> str:
        return str(
            self.tracker.register(
                SALE_MODEL, self.results["prepare"], self.settings.stage
            )
        )

    def _score(self) -> str:
        model_version = self.tracker.registry().load_stage(
            SALE_MODEL, self.settings.stage
        )
        publish_predictions(
            self._sales(self.settings.scoring_window),
            self._features(),
            model_version.model,
        )
        return str(model_version.version)

    def _features(self) -> FeatureStore:
        return FeatureStore(self.workspace)

    def _sales(self, window: DateWindow) -> DataFrame:
        return self._silver("house_sells").filter(window.contains("sale_date"))

    def _silver(self, name: str) -> DataFrame:
        return self.workspace.table(SILVER, name).read()
