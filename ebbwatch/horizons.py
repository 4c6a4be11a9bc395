"""Prediction horizons and their train, validation and test cutoff dates."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.months import shift_month

SUPPORTED_STEPS = (1, 2)
DEFAULT_LAST_MONTH = dt.date(2023, 12, 1)


class NoTrainingDataError(ValueError):
    """Raised when there are rows to validate or score but no labelled rows before the cutoff."""


def validate_horizon(steps: int) -> None:
    """Raise ``ValueError`` if the feature table has no label column for this horizon."""
    if steps not in SUPPORTED_STEPS:
        raise ValueError(f"horizon must be 1 or 2, got {steps!r}")


@dataclass(frozen=True)
class Horizon:
    """A churn prediction horizon of ``steps`` rows, for a history ending in ``last_month``.

    The final ``steps`` months have no labels yet and form the test set to be scored. The preceding
    month is the validation set, and all earlier months are the training set.
    """

    steps: int
    last_month: dt.date = DEFAULT_LAST_MONTH

    def __post_init__(self) -> None:
        validate_horizon(self.steps)

    @classmethod
    def following(cls, df: DataFrame, steps: int) -> "Horizon":
        """Create a horizon with cutoffs derived from the latest date in ``df``."""
        latest_month = df.agg(F.trunc(F.max("date"), "month")).first()[0]
        return cls(steps, latest_month or DEFAULT_LAST_MONTH)

    @property
    def name(self) -> str:
        """Short name used in output paths and metrics files."""
        return f"{self.steps}M"

    @property
    def label(self) -> str:
        """Name of the label column for this horizon."""
        return f"churn_{self.steps}m"

    @property
    def validation_start(self) -> dt.date:
        """First day of the validation month."""
        return shift_month(self.last_month, -self.steps)

    @property
    def test_start(self) -> dt.date:
        """First day of the open-ended test period."""
        return shift_month(self.validation_start, 1)

    def periods(self) -> dict[str, Column]:
        """Return each split's date predicate. Splits are disjoint, and null dates match none."""
        date = F.col("date")
        return {
            "train": date < self.validation_start,
            "validation": (date >= self.validation_start) & (date < self.test_start),
            "test": date >= self.test_start,
        }

    def split_name(self) -> Column:
        """Return a column with the name of the split that each row's date falls in."""
        return F.coalesce(
            *(F.when(condition, name) for name, condition in self.periods().items())
        )

    def is_labelled(self) -> Column:
        """Return a predicate for rows with a non-null binary label."""
        return F.col(self.label).isin(0, 1)

    def is_usable(self) -> Column:
        """Return a predicate for rows that are labelled or in the test set, which needs no label."""
        return F.coalesce(self.periods()["test"] | self.is_labelled(), F.lit(False))

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Return the labelled rows before the validation month."""
        return df.filter(self.periods()["train"] & self.is_labelled())

    def rows_to_learn_from(self, df: DataFrame) -> DataFrame:
        """Return the training rows, raising if there are none but other usable rows exist."""
        train_df = self.training_rows(df)
        if train_df.isEmpty() and not df.filter(self.is_usable()).isEmpty():
            raise NoTrainingDataError(
                f"no row with {self.label} lies before the cut-off {self.validation_start}, "
                f"which assumes that the history ends in {self.last_month:%Y-%m}"
            )
        return train_df

    def validation_rows(self, df: DataFrame) -> DataFrame:
        """Return the labelled rows in the validation month."""
        return df.filter(self.periods()["validation"] & self.is_labelled())

    def test_rows(self, df: DataFrame) -> DataFrame:
        """Return the test-period rows to be scored."""
        return df.filter(self.periods()["test"])


ONE_MONTH = Horizon(1)
TWO_MONTHS = Horizon(2)
HORIZONS = (ONE_MONTH, TWO_MONTHS)
LABELS = tuple(horizon.label for horizon in HORIZONS)
FIRST_VALIDATION_DATE = min(horizon.validation_start for horizon in HORIZONS)
