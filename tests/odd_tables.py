"""Small source tables of edge-case rows. All names, contact details and texts are synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
Activity is skewed: one hot member ID accounts for about a third of it.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from fairlead.plans.defaults import SETTINGS

AS_OF = SETTINGS.as_of
HOT_MEMBER_ID = "7"
MEMBERS = 150

NULL_LIKE_KEYS = ["", " ", "nan", "None", "nan.0", ".0"]
FLAGS = ["true", "TRUE", "True", "false", "false", "False", " true", "1", ""]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'a "quoted", word',
    "two\nlines",
    "cr\ronly",
    "cr\r\nlf",
    "back\\slash\\",
    '"',
    "#hash",
    "nan",
    "NA",
    "émoji \N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "\ttab",
]
REGIONS = [
    *["Monts-Quervelle"] * 5,
    *["Val-d'Orbrune"] * 9,
    "—",
    "None",
    *EDGE_CASE_STRINGS,
]
LEVELS = [
    *["Terminale voie Azur"] * 6,
    "Bac+1;Bac+2",
    " Seconde¤option",
    "LYCÉE",
    "Premiere",
    "(Vide)",
    "Master\N{NO-BREAK SPACE}",
    "Licence",
    "Doctorat",
    "—",
    "nan",
    "",
    ";x",
]
FIELDS = [
    "Finance",
    "Conseil immobilier",
    "Arts",
    "Sport",
    "Droit",
    "Santé",
    "(Vide)",
    "",
]
TIMESTAMP_STRINGS = [
    *["2001-02-03"] * 12,
    "2008-05-03",
    "2008-05-03 12:00:00",
    "2008-05-03T12:00:00.000001Z",
    "2008-05-03T14:00:00+02:00",
    "2008-05-03 11:00:00-02:00",
    "2008-06-20 00:00:00 UTC",
    "5/3/2008",
    "13/5/2008",
    "2008/7/4",
    " 1900-01-01\t",
    "2031-01-01",
    "2008-02-30",
    "soon",
    "",
]
NUMERIC_STRINGS = [
    "120",
    "12.0",
    " 7 ",
    "-1",
    "0",
    "1.2e+01",
    "2.5",
    "12,0",
    "NaN",
    "1e999",
    "",
]
EMAILS = ["m{}@a.test", " M{}@A.test", "m{}@b.test", "none@a.test", ""]
SEASONS = [*["25/26"] * 6, *["24/25"] * 3, "25/26 ", ""]
STATUSES = [
    *["Toujours inscrit"] * 14,
    " Toujours inscrit\n",
    "nan",
    "",
    " Compte clos",
    "pause",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key_variant(key: object) -> str:
        return choice(
            [*["{}"] * 8, "{}.0", " {} ", "\t{}.0\N{NO-BREAK SPACE}", "0{}"]
        ).format(key)

    def random_member_id() -> str:
        if rng.random() < 0.05:
            return choice(NULL_LIKE_KEYS)
        return random_key_variant(
            HOT_MEMBER_ID if rng.random() < 0.38 else rng.randrange(MEMBERS + 10)
        )

    def random_timestamp() -> datetime:
        days = choice(
            [*range(-1, 10), *range(0, 70, 7), 30, 31, 36.4, 90, 91, 124, 200, 365, 366]
        )
        return AS_OF - timedelta(days=days, microseconds=choice([0, 0, 0, 1, -1]))

    def generate_table(num_rows: int, **columns: object) -> list[dict]:
        def sample_value(spec: object) -> object:
            return (
                None
                if rng.random() < 0.04
                else spec() if callable(spec) else choice(spec)
            )

        rows = [
            {name: sample_value(spec) for name, spec in columns.items()}
            for _ in range(num_rows)
        ]
        revised_rows = [
            {**row, name: sample_value(columns[name])}
            for row in rows[:8]
            for name in columns
        ]
        rows += [*revised_rows, *rng.sample(rows, num_rows // 10), {}, {}]
        rng.shuffle(rows)
        return rows

    def generate_keyed_table(
        key_column: str, num_rows: int, **columns: object
    ) -> list[dict]:
        """Generate a table with sequential keys, where rows sharing a key are exact duplicates."""
        rows = [
            {**row, key_column: row_id}
            for row_id, row in enumerate(generate_table(num_rows, **columns))
        ]
        return rows + rows[:5]

    def generate_dimension(labels: list[str]) -> list[dict]:
        rows = [
            {"id": random_key_variant(key), "label": label}
            for key, label in enumerate(labels)
        ]
        return [
            *rows,
            *rows,
            {"id": "1.0", "label": None},
            {"id": "nan", "label": "lost"},
            {},
        ]

    mailing_columns = {
        "journey_id": range(5),
        "service": ["Forums", "forums", "", "A", "B", "C", "D, E"],
        "season": SEASONS,
    }
    return {
        "members": generate_table(
            2 * MEMBERS,
            member_id=lambda: choice(
                [random_key_variant(rng.randrange(MEMBERS))] * 9 + [random_member_id()]
            ),
            created_at=lambda: random_timestamp() - timedelta(days=choice([0, 60])),
            birth_date=TIMESTAMP_STRINGS,
            gender=EDGE_CASE_STRINGS,
            acquisition_source=["web", "fair", ""],
            email=lambda: choice(EMAILS).format(rng.randrange(60)),
            phone=lambda: choice(["+999 {}", "999-{}", "n/a"]).format(
                rng.randrange(120)
            ),
            **{
                f"{name}_id": lambda: random_key_variant(rng.randrange(20))
                for name in ("profile", "level", "domain", "track")
            },
            region=REGIONS,
            consent=[*["true"] * 9, " TRUE\t", "false", "oui"],
            **dict.fromkeys(
                ("optin_finance", "optin_housing", "optin_coaching"), FLAGS
            ),
            status=STATUSES,
            loaded_at=random_timestamp,
        ),
        "registrations": generate_table(
            450,
            registration_id=lambda: f"R{rng.randrange(300)}",
            member_id=random_member_id,
            season=SEASONS,
            event_code=["F1", "F2", "F3", "F4", "F5", "F6", "F 7/é", ""],
            city=EDGE_CASE_STRINGS,
            level=LEVELS,
            group_level=LEVELS,
            field_interests=lambda: choice([";", " ; ", "¤detail;"]).join(
                rng.choices(FIELDS, k=3)
            ),
            channel_interests=EDGE_CASE_STRINGS,
            registered_at=random_timestamp,
            showed_up=FLAGS,
            arrived_at=random_timestamp,
            loaded_at=random_timestamp,
        )
        + [
            {
                "registration_id": "R0",
                "member_id": "1",
                "event_code": "F9",
                "registered_at": AS_OF,
            }
        ],
        "messages": generate_table(
            700,
            message_id=lambda: f"M{rng.randrange(600)}",
            member_id=random_member_id,
            **mailing_columns,
            topic=["Budget", "Habitat", "Stages", ""],
            sent_at=random_timestamp,
            opened=FLAGS,
            clicked=FLAGS,
            unsubscribed=["true", *["false"] * 9],
            loaded_at=random_timestamp,
        ),
        "chats": generate_table(
            150,
            chat_id=lambda: f"C{rng.randrange(100)}",
            member_id=random_member_id,
            status=["ended", "ended", "Ended", "ended ", "running"],
            created_at=lambda: random_timestamp() - timedelta(weeks=choice([0, 0, 9])),
            last_message_at=random_timestamp,
            input_tokens=range(-5, 50),
            output_tokens=range(50),
            feedback=[*EDGE_CASE_STRINGS, "long, " * 5_000],
            loaded_at=random_timestamp,
        ),
        "campaigns": generate_table(
            120,
            **{**mailing_columns, "journey_id": range(2, 8)},
            sent_on=TIMESTAMP_STRINGS,
            **dict.fromkeys(
                ("sends", "unique_clicks", "unsubscribes"), NUMERIC_STRINGS
            ),
        ),
        "dim_level": generate_dimension(LEVELS),
        "dim_profile": generate_dimension(EDGE_CASE_STRINGS),
        "dim_domain": [
            *generate_dimension(FIELDS * 2),
            {"id": "2", "label": "Zoologie"},
        ],
        "dim_track": generate_dimension(["one", "two"]),
        "registration_csv": [
            {"file_name": "lost.csv", "record_no": 1, "record_text": "a,b"}
        ],
        "buyers": [
            {"buyer_id": n, "exclusive": [True, False, None][n % 3]} for n in range(9)
        ],
        "buyer_orders": generate_keyed_table(
            "order_id",
            40,
            buyer_id=range(10),
            regions=lambda: rng.choices([*REGIONS, None], k=rng.randrange(5)),
            quota=[-1, 0, 1, 1, 1, 2, 2**31 - 1],
            starts_on=[AS_OF.date() - timedelta(days=days) for days in (-1, 0, 9, 9)],
            ends_on=[AS_OF.date() + timedelta(days=days) for days in (-1, 0, 9, 9)],
        ),
        "lead_deliveries": generate_keyed_table(
            "delivery_id",
            150,
            buyer_id=range(10),
            member_id=random_member_id,
            delivered_at=random_timestamp,
            exclusive=[True, *[False] * 5],
        ),
        "followup_trial": generate_keyed_table(
            "ticket_id",
            200,
            member_id=random_member_id,
            event_code=["F1", "F2", ""],
            category=["day", "weekend", ""],
            holdout=[True, False],
            **dict.fromkeys(
                ("sent_at", "reused_at"), lambda: choice([None, random_timestamp()])
            ),
        ),
    }
