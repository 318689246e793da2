"""Life-moment audiences for partners, with evidence of each member's consent."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairlead.functions.times import instant
from fairlead.scoring.accounts import TOPIC_OPT_INS
from fairlead.scoring.segments import MOMENT_OPT_INS
from fairlead.storage import folders

AUDIENCE_COLUMNS = (
    "member_id",
    "life_moment",
    "lead_class",
    "composite_score",
    "consent",
    *TOPIC_OPT_INS,
)

_TABLE_NAME = "audiences"
_SCHEMA = """
    member_id string, life_moment string, lead_class string, composite_score double,
    consent boolean, optin_finance boolean, optin_housing boolean, optin_coaching boolean,
    as_of timestamp_ntz"""


def segment_audiences(leads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the leads eligible for their life moment's audience.

    A life moment can be inferred from a study field, but that does not imply consent: if the moment
    has a topic opt-in, leads without it are excluded.
    """
    opt_in_conditions = [
        (col("life_moment") != moment) | col(opt_in)
        for moment, opt_in in MOMENT_OPT_INS.items()
    ]
    eligible_leads = leads.filter(reduce(and_, opt_in_conditions))
    return eligible_leads.select(*AUDIENCE_COLUMNS, instant(as_of).alias("as_of"))


def write_audiences(audiences: DataFrame, folder: str) -> None:
    """Write the audiences as Parquet, partitioned by life moment."""
    folders.write_parquet(audiences, folders.child(folder, _TABLE_NAME), "life_moment")


def read_audiences(
    spark: SparkSession, folder: str, life_moment: str | None = None
) -> DataFrame:
    """Read all published audiences, or a single one using partition pruning."""
    audiences = spark.read.schema(_SCHEMA).parquet(
        folders.glob_escape(folders.child(folder, _TABLE_NAME))
    )
    if life_moment is not None:
        audiences = audiences.filter(col("life_moment") == life_moment)
    return audiences.select(*AUDIENCE_COLUMNS, "as_of")
