"""Allocation of top leads to buyers by region, quota and exclusivity."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
)

from fairlead.functions.times import instant
from fairlead.operators.frames import literal_frame, union_all
from fairlead.operators.ranking import with_row_number
from fairlead.operators.skew import lookup_join
from fairlead.products.files import PublishedFile
from fairlead.sources.csv_files import write_csv
from fairlead.storage import folders

LEAD_COLUMNS = ("member_id", "region", "lead_order")
BUYER_LISTS = "buyer_lists"
UNFILLED_FILE = PublishedFile(
    "unfilled_quota.csv",
    "buyer_id bigint, region string, quota bigint, given bigint, unfilled bigint",
)

_DELIVERY_LOG_SCHEMA = (
    "buyer_id bigint, member_id string, exclusive boolean, delivered_at timestamp_ntz"
)


def regional_quotas(buyers: DataFrame, orders: DataFrame, run_date: date) -> DataFrame:
    """Sum ``quota`` per known buyer and ``region`` over the orders active on ``run_date``."""
    has_started = col("starts_on") <= run_date
    has_ended = col("ends_on") < run_date
    is_active = (isnull("starts_on") | has_started) & (isnull("ends_on") | ~has_ended)
    return (
        orders.filter(is_active & (col("quota") > 0))
        .distinct()
        .select("buyer_id", "quota", explode(array_distinct("regions")).alias("region"))
        .filter("region IS NOT NULL")
        .groupBy("buyer_id", "region")
        .agg(F.sum("quota").alias("quota"))
        .join(
            buyers.selectExpr("buyer_id", "exclusive IS TRUE AS exclusive"), "buyer_id"
        )
    )


def allocate_leads(
    leads: DataFrame, quotas: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Allocate leads to buyers, returning one row per buyer and allocated lead.

    Leads previously sold exclusively are excluded. In each region, undelivered leads are allocated
    round-robin to the exclusive buyers in rank order. Each non-exclusive buyer then gets the top
    remaining leads it has not already received, so a lead fans out to at most one row per buyer,
    and there are few buyers.

    Args:
        leads: Ranked leads. Read several times, so they should be checkpointed.
        quotas: Output of ``regional_quotas``.
        deliveries: Past deliveries, with ``buyer_id``, a cleaned ``member_id`` and ``exclusive``.
    """
    past_deliveries = folders.checkpoint(
        deliveries.groupBy("member_id", "buyer_id").agg(
            bool_or("exclusive").alias("exclusive")
        )
    )
    leads = leads.select(*LEAD_COLUMNS).filter("region IS NOT NULL")
    undelivered_leads = leads.join(past_deliveries, "member_id", "left_anti")
    exclusive_allocation = folders.checkpoint(
        _allocate_round_robin(undelivered_leads, quotas.filter("exclusive"))
    )

    exclusive_member_ids = union_all(
        [exclusive_allocation, past_deliveries.filter("exclusive")]
    ).select("member_id")
    demand = collect_list(struct("buyer_id", "quota")).alias("demand")
    non_exclusive_demand = quotas.filter("NOT exclusive").groupBy("region").agg(demand)
    candidates = (
        lookup_join(
            leads.join(exclusive_member_ids, "member_id", "left_anti"),
            non_exclusive_demand,
            ["region"],
        )
        .select(*LEAD_COLUMNS, inline("demand"))
        .join(past_deliveries, ["member_id", "buyer_id"], "left_anti")
    )
    ranked_candidates = with_row_number(
        candidates, ["lead_order"], by=["region", "buyer_id"]
    )
    allocations_by_exclusivity = {
        True: exclusive_allocation,
        False: ranked_candidates.filter("position <= quota"),
    }
    return union_all(
        df.select("buyer_id", *LEAD_COLUMNS, lit(is_exclusive).alias("exclusive"))
        for is_exclusive, df in allocations_by_exclusivity.items()
    )


def unfilled_quotas(quotas: DataFrame, allocation: DataFrame) -> DataFrame:
    """Return the buyer and region pairs that were allocated fewer leads than their quota."""
    allocated_counts = allocation.groupBy("buyer_id", "region").agg(
        count("*").alias("given")
    )
    return (
        quotas.join(allocated_counts, ["buyer_id", "region"], "left")
        .fillna({"given": 0})
        .withColumn("unfilled", expr("quota - given"))
        .filter("unfilled > 0")
    )


class DeliveryStore:
    """Storage for the latest allocation's buyer lists and the daily delivery log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._records = folders.child(folder, "deliveries")

    def recorded_before(self, run_date: date) -> DataFrame:
        """Read the deliveries logged in this store before ``run_date``."""
        date_folders = folders.list_complete_subfolders(self.spark, self._records)
        paths = [
            folders.child(self._records, name)
            for name in date_folders
            if name < run_date.isoformat()
        ]
        if not paths:
            return literal_frame(self.spark, [], _DELIVERY_LOG_SCHEMA)
        return self.spark.read.schema(_DELIVERY_LOG_SCHEMA).parquet(
            *map(folders.glob_escape, paths)
        )

    def publish(
        self,
        allocation: DataFrame,
        quotas: DataFrame,
        as_of: datetime,
        byte_order_mark: bool,
    ) -> None:
        """Overwrite the day's delivery log, then write the buyer lists and unfilled quotas."""
        deliveries = allocation.select("buyer_id", "member_id", "exclusive")
        folders.write_parquet(
            deliveries.withColumn("delivered_at", instant(as_of)),
            folders.child(self._records, as_of.date().isoformat()),
        )
        buyer_lists = allocation.orderBy("buyer_id", "lead_order")
        write_csv(
            buyer_lists,
            folders.child(self.folder, BUYER_LISTS),
            ["buyer_id"],
            byte_order_mark,
        )
        unfilled = unfilled_quotas(quotas, allocation).orderBy("buyer_id", "region")
        UNFILLED_FILE.write(unfilled, self.folder, byte_order_mark)


def _allocate_round_robin(leads: DataFrame, quotas: DataFrame) -> DataFrame:
    """Allocate each region's leads to its buyers round-robin, without materialising the rounds.

    The set of active buyers only changes when a quota is filled. Within each phase between those
    changes the assignment is cyclic, so a lead's buyer is determined by its offset in the phase
    modulo the number of active buyers.
    """
    region_window = Window.partitionBy("region")
    asc_window = region_window.orderBy("quota")
    desc_window = region_window.orderBy(desc("quota"))
    num_rounds = col("quota") - lag("quota", default=0).over(asc_window)
    phases = (
        quotas.withColumn(
            "seated", sort_array(collect_list("buyer_id").over(desc_window))
        )
        .select("region", "quota", "seated")
        .distinct()
        .withColumn("length", num_rounds * size("seated"))
        .withColumn("last", F.sum("length").over(asc_window))
        .groupBy("region")
        .agg(
            expr(
                "collect_list(struct(last - length + 1 AS first, last, seated)) AS phases"
            )
        )
    )
    phases = folders.checkpoint(phases)
    candidates = lookup_join(leads, phases, ["region"], "left_semi")
    ranked_candidates = with_row_number(candidates, ["lead_order"], by=["region"])
    return (
        lookup_join(ranked_candidates, phases, ["region"])
        .selectExpr(
            "*",
            "inline(filter(phases, one -> position BETWEEN one.first AND one.last))",
        )
        .selectExpr(
            "seated[int((position - first) % size(seated))] AS buyer_id", *LEAD_COLUMNS
        )
    )
