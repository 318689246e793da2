"""Identity resolution: find duplicate accounts so that no contact is sold twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
)

from fairlead.functions.text import normalize_text, null_if_empty
from fairlead.operators.components import connected_components
from fairlead.operators.ranking import top_k
from fairlead.operators.skew import lookup_join
from fairlead.session import partitions_for_row_count
from fairlead.storage.folders import checkpoint

# Contacts shared by more accounts than this are treated as placeholders and excluded from matching.
MAX_ACCOUNTS_PER_CONTACT = 20


def shared_contact_groups(
    accounts: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Group accounts into connected components linked by a shared email or phone number."""
    contacts = checkpoint(
        accounts.select(
            "member_id",
            normalize_text("email").alias("email"),
            null_if_empty(regexp_replace("phone", "[^0-9]+", "")).alias("phone"),
        )
    )
    components = connected_components(_build_contact_edges(contacts, max_accounts))
    components = components.toDF("member_id", "group_id")
    sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    grouped = contacts.join(components, "member_id", "left").selectExpr(
        "member_id", "coalesce(group_id, member_id) AS group_id"
    )
    with_sizes = lookup_join(grouped, sizes, ["group_id"], "left")
    return with_sizes.selectExpr(
        "member_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def find_near_duplicate_emails(accounts: DataFrame) -> DataFrame:
    """Find all pairs of email addresses with a Levenshtein distance of 1.

    Each address is hashed in full and once per single-character deletion. Substitutions match on
    hash and deletion position; insertions and deletions match the hash of a full address.
    Both joins emit each true match once. The only false positives are hash collisions, which a
    final edit distance check removes.
    """
    addresses = checkpoint(
        accounts.select("member_id", normalize_text("email").alias("email"))
        .filter(col("email").contains("@"))
        .groupBy("email")
        .agg(F.min("member_id").alias("member_id"))
        .withColumn("address", monotonically_increasing_id())
    )
    variants = checkpoint(_find_shared_deletion_hashes(addresses))
    # Force sort-merge joins. Spark estimates both sizes from the compressed files and ignores the
    # per-character explode, so it would otherwise broadcast these tables through the driver.
    addresses = addresses.hint("merge")
    variants = variants.hint("merge")
    deletion_variants = variants.filter("gap > 0").select("variant", "gap", "address")
    substitutions = (
        deletion_variants.toDF("variant", "gap", "a")
        .join(deletion_variants.toDF("variant", "gap", "b"), ["variant", "gap"])
        .filter("a < b")
    )
    deletions = (
        variants.filter("ends_run")
        .selectExpr("variant", "address AS a")
        .join(
            variants.filter("gap = 0").selectExpr("variant", "address AS b"), "variant"
        )
    )
    candidates = substitutions.select("a", "b").union(deletions.select("a", "b"))
    return (
        candidates.join(addresses.toDF("email_a", "id_a", "a"), "a")
        .join(addresses.toDF("email_b", "id_b", "b"), "b")
        .filter("levenshtein(email_a, email_b, 1) = 1")
        .selectExpr(
            "least(id_a, id_b) AS member_a",
            "greatest(id_a, id_b) AS member_b",
            "length(email_a) = length(email_b) AS same_length",
        )
        .distinct()
    )


def _find_shared_deletion_hashes(addresses: DataFrame) -> DataFrame:
    """Find variant hashes shared across addresses. ``gap`` is the deleted position (0 for none)."""
    (num_variants,) = addresses.selectExpr("zeroifnull(sum(length(email) + 1))").first()
    num_partitions = partitions_for_row_count(addresses.sparkSession, num_variants)
    window = Window.partitionBy("variant")
    return (
        addresses.repartition(num_partitions, "address")
        .selectExpr("*", "explode(sequence(0, length(email))) AS gap")
        .selectExpr(
            "xxhash64(IF(gap = 0, email, overlay(email, '', gap, 1))) AS variant",
            "gap",
            "address",
            # Deletions within a run of equal characters give the same variant; flag only the last.
            "gap > 0 AND substr(email, gap, 1) != substr(email, gap + 1, 1) AS ends_run",
        )
        .repartition(num_partitions, "variant")
        .withColumn(
            "is_shared", F.min("address").over(window) < F.max("address").over(window)
        )
        .filter("is_shared")
        .drop("is_shared")
    )


def _build_contact_edges(contacts: DataFrame, max_accounts: int) -> DataFrame:
    """Link accounts to the lowest member ID per contact, giving the same components as all pairs."""
    contact_key = ["channel", "value"]
    unpivoted = contacts.unpivot("member_id", ["email", "phone"], *contact_key).dropna()
    # One account over the limit identifies a placeholder, so its other rows can skip the shuffle.
    capped_contacts = top_k(unpivoted, max_accounts + 1, ["member_id"], by=contact_key)
    window = Window.partitionBy(*contact_key)
    return (
        capped_contacts.select(
            "member_id",
            F.min("member_id").over(window).alias("first_holder"),
            count("*").over(window).alias("holders"),
        )
        .filter(col("holders") <= max_accounts)
        .drop("holders")
    )
