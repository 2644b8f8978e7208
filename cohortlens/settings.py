"""Study parameters, passed explicitly to every job (no globals)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PathwaySettings:
    """Parameters of the event-sequence analysis.

    combination_window: event dates closer than this many days are snapped together
        (0 leaves dates unchanged).
    allow_repeats: keep a combination that already occurred earlier in the sequence.
    max_depth: keep at most this many steps per subject (None keeps all; reports
        show ten step columns).
    min_cell_count: prefixes supported by fewer subjects are blanked in reports.
    """

    combination_window: int = 30
    allow_repeats: bool = False
    max_depth: int | None = 10
    min_cell_count: int = 5
    generation_id: int = 1


@dataclass(frozen=True)
class RiskWindow:
    """When follow-up of an episode opens, in days from its start, and closes, in days from its end.

    By default it opens the day before the start, so that an outcome on that day counts.
    """

    open_offset: int = -1
    close_offset: int = 0


@dataclass(frozen=True)
class StudySettings:
    """Calendar and cohort parameters of the diabetes-complication study."""

    study_start: dt.date = dt.date(2001, 1, 1)
    study_end: dt.date = dt.date(2019, 12, 31)
    min_age: int = 18
    target_prior_days: int = 365
    # label prefix removed from cohort names in reports
    label_prefix: str = "XS_"
    # cohort ids of the cohorts supplied from outside ("given") and built ones
    given_target_id: int = 101
    built_target_id: int = 1
    confirmed_outcome_id: int = 3
    first_event_outcome_ids: tuple[int, ...] = (2, 4, 5, 6, 7, 8)
    pathways: PathwaySettings = field(default_factory=PathwaySettings)
    risk_window: RiskWindow = field(default_factory=RiskWindow)
    analysis_id: int = 1

    @property
    def first_year(self) -> int:
        return self.study_start.year

    @property
    def last_year(self) -> int:
        return self.study_end.year
