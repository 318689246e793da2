"""Business rules for a scoring run. All defaults are the production values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from fairlead.functions.times import TIME_FORMATS
from fairlead.sources.schemas import SCHEMAS

# Raw intent points per registration, attendance and chat. Email clicks and opens each count once.
INTENT_POINTS = {
    "event_registrations": 20,
    "events_attended": 10,
    "chatbot_sessions": 15,
    "email_clicked": 12,
    "email_opened": 5,
}

# Completeness points per populated profile column.
COMPLETENESS_POINTS = {
    "email": 25,
    "phone": 15,
    "region": 15,
    "birth_date": 10,
    "level_label": 20,
    "domain": 15,
}


@dataclass(frozen=True)
class Weights:
    """The weight of each sub-score in the composite score."""

    freshness: float = 0.35
    intent: float = 0.45
    completeness: float = 0.20

    def __post_init__(self) -> None:
        weights = (self.freshness, self.intent, self.completeness)
        if min(weights) < 0 or abs(sum(weights) - 1) > 1e-6:
            raise ValueError(
                f"weights must be non-negative and add up to 1, got {weights}"
            )


@dataclass(frozen=True)
class ScoreRules:
    """Parameters for computing a profile's three sub-scores, composite score and class.

    Attributes:
        daily_decay: Freshness decay rate per day of inactivity; 0.015 gives a 46-day half-life.
        days_if_undated: Days of inactivity assumed for a profile with no dated interaction.
        intent_scale: Raw points at which intent reaches tanh(1), about 76 out of 100.
        class_cuts: Upper percentile cutoffs for class C and class B.
    """

    weights: Weights = Weights()
    daily_decay: float = 0.015
    days_if_undated: int = 365
    intent_points: Mapping[str, int] = field(
        default_factory=INTENT_POINTS.copy, hash=False
    )
    intent_scale: float = 200.0
    completeness_points: Mapping[str, int] = field(
        default_factory=COMPLETENESS_POINTS.copy, hash=False
    )
    class_cuts: tuple[int, int] = (55, 85)

    def __post_init__(self) -> None:
        c_cutoff, b_cutoff = self.class_cuts
        if not 0 <= c_cutoff <= b_cutoff <= 100:
            raise ValueError(
                f"class cuts must be rising percentiles, got {self.class_cuts}"
            )


@dataclass(frozen=True)
class ContactRules:
    """Contact eligibility rules that apply in addition to consent.

    Attributes:
        adult_days: Minimum age in whole days: 18 years of 365.25 days, rounded up.
        allow_unknown_age: Allow accounts without a parseable birth date. This can admit minors.
        allow_unknown_status: Allow accounts without a status.
        birth_notations: Birth date formats, in order of preference; see ``parse_time``.
    """

    adult_days: int = 6575
    allow_unknown_age: bool = True
    allow_unknown_status: bool = True
    active_status: str = "Toujours inscrit"
    closed_status: str = "Compte clos"
    birth_notations: tuple[str, ...] = TIME_FORMATS


@dataclass(frozen=True)
class Settings:
    """Run configuration. Together with the input data, it fully determines the result.

    Attributes:
        as_of: Reference time as a naive UTC datetime. Ages and recency are computed from it, never
            from the wall clock, so runs are reproducible.
        season: The season whose messages and campaigns are included, such as ``25/26``.
        first_values_by: The column that orders a member's registrations when selecting the
            profile's level, interests and city. It must be a required column.
    """

    as_of: datetime
    season: str
    scoring: ScoreRules = ScoreRules()
    contact: ContactRules = ContactRules()
    first_values_by: str = "registration_id"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                f"as_of must be a UTC time without a zone, got {self.as_of}"
            )
        if self.first_values_by not in SCHEMAS["registrations"].required():
            raise ValueError(
                f"{self.first_values_by} is no required column of registrations"
            )


def get_season(timestamp: datetime) -> str:
    """Return the season of a timestamp. Seasons follow the school year and start in September."""
    start_year = timestamp.year if timestamp.month >= 9 else timestamp.year - 1
    return f"{start_year % 100:02d}/{(start_year + 1) % 100:02d}"
