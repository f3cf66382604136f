"""Tracking of completed steps in a long-running job, so they can be skipped on restart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.functions import col, max_by

from pricewright.sources.records import create_dataframe, utc_now
from pricewright.sources.workspace import TRACKING, Table, Workspace

MILESTONE_TABLE = "milestones"
MILESTONE_SCHEMA = (
    "job_id string, step string, result string, finished_at timestamp_ntz"
)


@dataclass(frozen=True)
class Milestones:
    """A job's completed steps. Each is recorded after its output is saved, and reruns if the job stops in between."""

    workspace: Workspace
    job_id: str

    @property
    def table(self) -> Table:
        return self.workspace.table(TRACKING, MILESTONE_TABLE)

    def reached(self) -> dict[str, str | None]:
        """Return the latest recorded result for each completed step."""
        if not self.table.exists():
            return {}
        job_milestones = self.table.read().filter(col("job_id") == self.job_id)
        return dict(
            job_milestones.groupBy("step")
            .agg(max_by("result", "finished_at"))
            .collect()
        )

    def record(self, *steps: str, result: str | None = None) -> None:
        records = [
            {
                "job_id": self.job_id,
                "step": step,
                "result": result,
                "finished_at": utc_now(),
            }
            for step in steps
        ]
        self.table.append(
            create_dataframe(self.workspace.spark, records, MILESTONE_SCHEMA)
        )
