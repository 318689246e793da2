"""Declared schemas of the source tables.

IDs, flags and birth dates are strings because they arrive that way; the helpers in
``fairlead.functions`` parse them. All columns are nullable and rows may be duplicated.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, and which columns may be missing from a source.

    Attributes:
        types: The data type of each column, in schema order.
        optional: Columns that are filled with nulls when missing.
        on_demand: Columns that are required only by the jobs that use them.
    """

    types: Mapping[str, str]
    optional: frozenset[str]
    on_demand: frozenset[str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def required(self, needs: Collection[str] = ()) -> list[str]:
        """Return the required columns, including the on-demand columns listed in ``needs``."""
        not_required = self.optional | self.on_demand.difference(needs)
        return [name for name in self.types if name not in not_required]

    def columns_of_type(self, dtype: str) -> list[str]:
        """Return the names of the columns with the given data type, in schema order."""
        return [
            name for name, declared_type in self.types.items() if declared_type == dtype
        ]


def _build_table_schema(
    columns: str, optional: str = "", on_demand: str = "", **types: str
) -> TableSchema:
    """Build a schema from whitespace-separated column names. Types default to string."""
    column_types = {name: types.get(name, "string") for name in columns.split()}
    return TableSchema(
        column_types, frozenset(optional.split()), frozenset(on_demand.split())
    )


# Maps dimension tables to the profile columns they fill; the foreign key in members is <column>_id.
DIMENSIONS = {
    "dim_level": "level",
    "dim_profile": "profile",
    "dim_domain": "domain",
    "dim_track": "track",
}

SCHEMAS = {
    "registrations": _build_table_schema(
        """registration_id member_id season event_id event_code city registration_type category
        group_size visitor_profile level group_level field_interests channel_interests
        registered_at showed_up arrived_at loaded_at""",
        optional="group_level",
        on_demand="""event_id registration_type category group_size visitor_profile arrived_at
        loaded_at""",
        event_id="bigint",
        group_size="int",
        registered_at=TIMESTAMP_TYPE,
        arrived_at=TIMESTAMP_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "members": _build_table_schema(
        """member_id created_at birth_date gender acquisition_source email phone profile_id
        level_id domain_id track_id postal_code region department country consent optin_publisher
        optin_finance optin_housing optin_coaching optin_health status loaded_at""",
        optional="gender department country optin_publisher",
        on_demand="postal_code optin_health loaded_at",
        created_at=TIMESTAMP_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "messages": _build_table_schema(
        """message_id member_id journey_id journey_name service message_type topic subtopic season
        sent_at interaction_type opened clicked unsubscribed unique_clicks loaded_at""",
        on_demand="""journey_id journey_name service message_type topic subtopic interaction_type
        unique_clicks loaded_at""",
        journey_id="bigint",
        sent_at=TIMESTAMP_TYPE,
        unique_clicks="int",
        loaded_at=TIMESTAMP_TYPE,
    ),
    "chats": _build_table_schema(
        """chat_id member_id status created_at last_message_at input_tokens output_tokens feedback
        loaded_at""",
        on_demand="input_tokens output_tokens feedback loaded_at",
        created_at=TIMESTAMP_TYPE,
        last_message_at=TIMESTAMP_TYPE,
        input_tokens="bigint",
        output_tokens="bigint",
        loaded_at=TIMESTAMP_TYPE,
    ),
    "campaigns": _build_table_schema(
        """journey_id journey_name service message_type topic subtopic season sent_on status target
        target_detail sends unique_clicks total_clicks unsubscribes""",
        optional="sends",
        on_demand="""journey_name message_type topic subtopic status target target_detail
        total_clicks unsubscribes""",
        journey_id="bigint",
    ),
    **{name: _build_table_schema("id label") for name in DIMENSIONS},
    "registration_csv": _build_table_schema(
        "file_name record_no record_text", record_no="bigint"
    ),
    "followup_trial": _build_table_schema(
        "ticket_id member_id event_code category holdout sent_at reused_at loaded_at",
        on_demand="loaded_at",
        ticket_id="bigint",
        holdout="boolean",
        sent_at=TIMESTAMP_TYPE,
        reused_at=TIMESTAMP_TYPE,
        loaded_at=TIMESTAMP_TYPE,
    ),
    "buyers": _build_table_schema(
        "buyer_id name exclusive", buyer_id="bigint", exclusive="boolean"
    ),
    "buyer_orders": _build_table_schema(
        "order_id buyer_id regions quota starts_on ends_on",
        order_id="bigint",
        buyer_id="bigint",
        regions="array<string>",
        quota="int",
        starts_on="date",
        ends_on="date",
    ),
    "lead_deliveries": _build_table_schema(
        "delivery_id buyer_id member_id delivered_at exclusive price_cents",
        on_demand="price_cents",
        delivery_id="bigint",
        buyer_id="bigint",
        delivered_at=TIMESTAMP_TYPE,
        exclusive="boolean",
        price_cents="int",
    ),
}

#: Every on-demand column, for jobs that pass entire tables downstream.
ALL_ON_DEMAND_COLUMNS = frozenset(
    name for schema in SCHEMAS.values() for name in schema.on_demand
)

MESSAGE_ENGAGEMENT_COLUMNS = ("opened", "clicked", "unsubscribed")

ACTIVITY_TABLES = ("registrations", "messages", "chats")
KEYED_TABLES = ("registrations", "members", "messages", "chats")
SCORING_TABLES = (*KEYED_TABLES, "dim_level", "dim_domain")
PROFILE_TABLES = (*KEYED_TABLES, *DIMENSIONS)
WAREHOUSE_TABLES = (*KEYED_TABLES, "campaigns", *DIMENSIONS)
SALES_TABLES = ("buyers", "buyer_orders", "lead_deliveries")
