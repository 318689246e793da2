"""Synthetic source tables of any size, for running the jobs without access to real data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    make_dt_interval,
    shiftrightunsigned,
    to_date,
    when,
    xxhash64,
)

from fairlead.config import Settings
from fairlead.functions.times import SECONDS_PER_DAY, instant
from fairlead.operators.frames import literal_frame
from fairlead.sources.readers import Source
from fairlead.sources.schemas import SCHEMAS

# Row count of each table relative to the number of members.
ROWS_PER_MEMBER = {
    "members": 1.0,
    "registrations": 1.62,
    "messages": 2.26,
    "chats": 0.43,
    "campaigns": 0.01,
}

# Fraction of members with each consent flag set.
OPT_IN_RATES = {
    "consent": 0.58,
    "optin_publisher": 0.72,
    "optin_finance": 0.31,
    "optin_housing": 0.24,
    "optin_coaching": 0.19,
}

# Synthetic labels, most frequent first.
LABELS = {
    "dim_level": ("Terminale", "Première", "Bac+1", "Licence", "Master", "Doctorat"),
    "dim_profile": ("Élève", "Proche", "Enseignant"),
    "dim_domain": ("Sciences", "Lettres", "Finance", "Immobilier", "Arts", "Sport"),
    "dim_track": ("Générale", "Technologique", "Professionnelle"),
}
REGIONS = ("Nord", "Sud", "Est", "Ouest", "Centre", "Îles")
CHANNELS = ("Forum", "Recherche", "Réseaux", "Parrainage")
TOPICS = ("Études", "Budget", "Habitat", "Stages")
JOURNEYS = 24
FAIRS = 40


@dataclass(frozen=True)
class DemoData(Source):
    """A source of nine consistent synthetic tables with activity up to ``settings.as_of``.

    Values are derived from a hash of the seed, column and row number, so the tables are generated
    in parallel and are deterministic regardless of partitioning or task retries.
    """

    settings: Settings
    members: int = 4_200
    seed: int = 42

    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        schema = SCHEMAS[table]
        if table in LABELS:
            dimension_rows = [
                (str(index), label) for index, label in enumerate(LABELS[table])
            ]
            return [literal_frame(spark, dimension_rows, schema.ddl)]
        if table not in ROWS_PER_MEMBER:
            return []
        column_builders = {
            "members": self._members,
            "registrations": self._registrations,
            "messages": self._messages,
            "chats": self._chats,
            "campaigns": self._campaigns,
        }
        column_exprs = column_builders[table]()
        columns = [
            column_exprs.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in schema.types.items()
        ]
        return [
            spark.range(round(self.members * ROWS_PER_MEMBER[table])).select(*columns)
        ]

    def _members(self) -> dict[str, Column]:
        rules = self.settings.contact
        status_probabilities = {
            rules.active_status: 0.82,
            rules.closed_status: 0.12,
            "En pause": 0.06,
        }
        return {
            "member_id": col("id"),
            "created_at": self._days_ago("created_at", 10, 730),
            "birth_date": to_date(self._days_ago("birth_date", 17 * 365, 31 * 365)),
            "acquisition_source": self._one_of("acquisition_source", CHANNELS),
            "email": format_string("member%d@demo.invalid", "id"),
            "phone": when(self._share("phone") < 0.71, format_string("+999%09d", "id")),
            "region": self._one_of("region", REGIONS),
            "status": self._weighted("status", status_probabilities),
            **{name: self._share(name) < rate for name, rate in OPT_IN_RATES.items()},
            **{
                f"{table.removeprefix('dim_')}_id": self._below(table, len(labels))
                for table, labels in LABELS.items()
            },
        }

    def _registrations(self) -> dict[str, Column]:
        event_id = self._below("fair", FAIRS)
        event_time = instant(self.settings.as_of) - make_dt_interval(
            (event_id * 6 + 10).cast("int")
        )
        attended = self._share("showed_up") < 0.61
        return {
            "registration_id": format_string("R%012d", "id"),
            "member_id": self._below("registrant", self.members),
            "season": lit(self.settings.season),
            "event_id": event_id,
            "event_code": format_string("FAIR-%02d", event_id),
            "city": format_string("Ville %d", event_id % 10),
            "level": self._one_of("level", LABELS["dim_level"]),
            "field_interests": self._one_of("field_interests", LABELS["dim_domain"]),
            "registered_at": event_time - self._span("registered_at", 1, 60),
            "showed_up": attended,
            "arrived_at": when(
                attended, event_time + self._span("arrived_at", 0, 0.25)
            ),
        }

    def _messages(self) -> dict[str, Column]:
        opened = self._share("opened") < 0.34
        return {
            **self._journey(),
            "message_id": format_string("M%012d", "id"),
            "member_id": self._below("recipient", self.members),
            "sent_at": self._days_ago("sent_at", 0, 300),
            "opened": opened,
            "clicked": opened & (self._share("clicked") < 0.28),
            "unsubscribed": self._share("unsubscribed") < 0.02,
        }

    def _chats(self) -> dict[str, Column]:
        started_at = self._days_ago("chat_start", 0, 180)
        return {
            "chat_id": format_string("C%012d", "id"),
            "member_id": self._below("chatter", self.members),
            "status": self._weighted(
                "chat", {"ended": 0.62, "running": 0.21, "dropped": 0.17}
            ),
            "created_at": started_at,
            "last_message_at": started_at + self._span("chat_length", 0, 0.03),
            **{
                name: self._below(name, 4_000)
                for name in ("input_tokens", "output_tokens")
            },
        }

    def _campaigns(self) -> dict[str, Column]:
        return {
            **self._journey(),
            "sent_on": to_date(self._days_ago("sent_on", 10, 200)),
            "sends": self._below("sends", 4_500) + 500,
            "unique_clicks": self._below("unique_clicks", 400) + 40,
        }

    def _journey(self) -> dict[str, Column]:
        journey_id = self._below("journey", JOURNEYS)
        return {
            "journey_id": journey_id,
            "service": format_string("Équipe %d", journey_id % 8),
            "topic": lit(list(TOPICS))[journey_id % len(TOPICS)],
            "season": lit(self.settings.season),
        }

    def _share(self, salt: str) -> Column:
        """Return a deterministic uniform value in [0, 1), independent for each salt."""
        return (
            shiftrightunsigned(xxhash64(lit(f"{self.seed}:{salt}"), "id"), 11) / 2**53
        )

    def _below(self, salt: str, upper_bound: int) -> Column:
        return floor(self._share(salt) * upper_bound)

    def _one_of(self, salt: str, values: Sequence[str]) -> Column:
        """Sample from ``values`` with a distribution skewed toward the earlier entries."""
        return lit(list(values))[floor(self._share(salt) ** 2 * len(values))]

    def _weighted(self, salt: str, probabilities: Mapping[str, float]) -> Column:
        bounds = list(accumulate(probabilities.values()))[:-1]
        return lit(list(probabilities))[
            sum((self._share(salt) >= bound).cast("int") for bound in bounds)
        ]

    def _span(self, salt: str, min_days: float, max_days: float) -> Column:
        days = self._share(salt) * (max_days - min_days) + min_days
        return make_dt_interval(secs=floor(days * SECONDS_PER_DAY))

    def _days_ago(self, salt: str, min_days: float, max_days: float) -> Column:
        return instant(self.settings.as_of) - self._span(salt, min_days, max_days)
