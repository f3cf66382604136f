"""Run parameters and their defaults. String inputs are validated here and never interpolated into SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from pricewright.errors import ParameterError
from pricewright.functions.dates import DAY_PATTERN, day_literal

DEFAULT_SEED = 42

# Model registry stages. The string "None" is a valid stage: the initial stage of a new version.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
SCORING_STAGES = (UNSTAGED, STAGING, PRODUCTION)

# The experiment under which runs are logged, and the registered names of the two models.
EXPERIMENT = "/Shared/housing"
SALE_MODEL = "housing"
TUNED_MODEL = "housing_tuned"


def check_stage(stage: str) -> str:
    """Validate that `stage` can be used for scoring and return it."""
    if stage not in SCORING_STAGES:
        raise ParameterError(
            f"stage must be one of {', '.join(SCORING_STAGES)}, not {stage!r}"
        )
    return stage


def require_positive(**settings: float) -> None:
    for name, value in settings.items():
        if not value > 0:
            raise ParameterError(f"{name} must be above 0, not {value}")


def parse_day(text: str) -> date:
    """Parse a valid calendar date in strict yyyy-mm-dd format."""
    if not isinstance(text, str) or not re.fullmatch(DAY_PATTERN, text):
        raise ParameterError(f"{text!r} is not written as yyyy-mm-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ParameterError(f"{text!r} is not a real day") from error


@dataclass(frozen=True)
class DateWindow:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ParameterError(f"the window {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, start: str, end: str) -> DateWindow:
        return cls(parse_day(start), parse_day(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, column: str) -> Column:
        """Return a predicate that tests whether a date column is in the window. Supports predicate pushdown."""
        return col(column).between(day_literal(self.start), day_literal(self.end))

    def months(self) -> list[DateWindow]:
        """Split the window at calendar month boundaries."""
        windows, start = [], self.start
        while start <= self.end:
            next_month_start = (start.replace(day=1) + timedelta(days=31)).replace(
                day=1
            )
            windows.append(
                DateWindow(start, min(next_month_start - timedelta(days=1), self.end))
            )
            start = next_month_start
        return windows


# The calendar's date range, and the default windows for training, later sales and scoring.
CALENDAR_YEAR = DateWindow.parse("2021-01-01", "2021-12-31")
TRAINING_WINDOW = DateWindow.parse("2021-01-06", "2021-06-30")
LATER_WINDOW = DateWindow.parse("2021-07-01", "2021-11-30")
SCORING_WINDOW = DateWindow.parse("2021-12-01", "2021-12-31")
PRE_SCORING_WINDOW = DateWindow(CALENDAR_YEAR.start, LATER_WINDOW.end)
POST_TRAINING_WINDOW = DateWindow(LATER_WINDOW.start, CALENDAR_YEAR.end)
