"""Study configuration that defines a cohort, its labels and its splits."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from caretier.vocabulary import SPLITS


@dataclass(frozen=True)
class DateWindow:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"window ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def years(cls, start_year: int, end_year: int) -> "DateWindow":
        """Create a window from 1 January of ``start_year`` to 31 December of ``end_year``."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    def extended_over(self, other: "DateWindow") -> "DateWindow":
        """Return the smallest window that covers both this window and ``other``."""
        return DateWindow(min(self.first, other.first), max(self.last, other.last))

    def __str__(self) -> str:
        if self == DateWindow.years(self.first.year, self.last.year):
            return f"{self.first.year}-{self.last.year}"
        return f"{self.first}..{self.last}"


@dataclass(frozen=True)
class Study:
    """Study parameters. Features come from ``history``, labels from the later ``outcome`` window.

    Attributes:
        inpatient_weight: Extra points per inpatient stay, in addition to counting as a visit.
        eras_require_visit: Whether a member without an outcome visit scores 0 despite drug eras.
        split_percents: Train, validation, test and production percentages, stratified by class.
        split_seed: Seed for assigning members to splits.
    """

    history: DateWindow = DateWindow.years(2008, 2008)
    outcome: DateWindow = DateWindow.years(2009, 2010)
    inpatient_weight: int = 3
    eras_require_visit: bool = True
    split_percents: tuple[int, int, int, int] = (40, 10, 10, 40)
    split_seed: int = 42

    def __post_init__(self) -> None:
        if self.outcome.first <= self.history.last:
            raise ValueError(
                "the outcome window must start after the history window ends"
            )
        percents = self.split_percents
        if len(percents) != len(SPLITS) or sum(percents) != 100 or min(percents) < 0:
            raise ValueError(
                f"split_percents must divide 100 among {', '.join(SPLITS)}"
            )

    @classmethod
    def described_by(cls, config: Mapping[str, Any]) -> "Study":
        """Deserialize a study from the output of ``describe``."""
        windows = {
            name: DateWindow(*map(date.fromisoformat, config[name]))
            for name in ("history", "outcome")
        }
        percents = tuple(config["split_percents"])
        return cls(**{**config, **windows, "split_percents": percents})

    def describe(self) -> dict[str, Any]:
        """Return all parameters as a JSON-serializable dict."""
        return {
            name: (
                [str(value.first), str(value.last)]
                if isinstance(value, DateWindow)
                else value
            )
            for name, value in vars(self).items()
        }

    @property
    def index_year(self) -> int:
        """The reference year for computing ages."""
        return self.history.last.year

    @property
    def label_rule(self) -> str:
        """A description of the labeling rule, stored with every training row and model version."""
        rule = (
            f"outcome_score_v1: score = total_visits + {self.inpatient_weight}*inpatient_visits"
            f" + drug_eras over {self.outcome}; rank-based terciles (tie-safe) -> Low/Medium/High"
        )
        return rule if self.eras_require_visit else f"{rule}; eras count without visits"


DEFAULT_STUDY = Study()
