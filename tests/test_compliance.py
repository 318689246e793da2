"""Test audits and allocations on synthetic accounts and buyers against hand-computed results."""

from codecs import BOM_UTF8
from dataclasses import replace
from datetime import date, datetime, timedelta

from fairlead.config import ContactRules
from fairlead.plans import auditing, publishing
from fairlead.plans.defaults import SETTINGS
from fairlead.products.allocation import (
    DeliveryStore,
    allocate_leads,
    regional_quotas,
    unfilled_quotas,
)
from tests.support import to_multiset, read_csv_records, make_source_df, write_tables


def january_date(day):
    return day and datetime(2026, 1, day)


def make_member_version(
    member_id, created_day, loaded_day, consent="true", **extra_fields
):
    timestamps = {
        "created_at": january_date(created_day),
        "loaded_at": january_date(loaded_day),
    }
    return {"member_id": member_id, "consent": consent, **timestamps, **extra_fields}


def test_age_audit_considers_all_birth_date_interpretations(spark, tmp_path):
    findings = {
        "3/11/2008": ("doubtful", 2, 17, 18),
        "4/4/2000": ("adult", 1, 26, 26),
        "2010-04-03 10:00": ("minor", 1, 16, 16),
        " 3.5.2008\t": ("adult", 1, 18, 18),
        "4-5-2008": ("minor", 1, 17, 17),
        "31.2.2000": ("unreadable", 0, None, None),
        "3x5x2008": ("unreadable", 0, None, None),
        " ": ("missing", 0, None, None),
    }
    members = [
        {"member_id": f"[{birth_date}]", "birth_date": birth_date, "consent": "true"}
        for birth_date in [*findings, "2015-01-01"]
    ]
    source = write_tables(tmp_path, {"members": members})
    expected = [
        (f"[{birth_date}]", *finding) for birth_date, finding in findings.items()
    ]
    assert to_multiset(auditing.age_check_audit(spark, source)) == to_multiset(expected)

    formats = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm", "d/M/yyyy", "d-M-yyyy")
    strict_settings = replace(SETTINGS, contact=ContactRules(birth_notations=formats))
    expected_strict = [row for row in expected if row[1] not in ("minor", "doubtful")]
    assert to_multiset(
        auditing.age_check_audit(spark, source, strict_settings)
    ) == to_multiset(expected_strict)


def test_consent_periods_track_latest_member_version(spark, tmp_path):
    members = [
        make_member_version("1", 1, None),
        make_member_version("1", 2, 3, region="moved"),
        make_member_version("1", 4, 5, optin_finance="true"),
        make_member_version("1", 5, 5, "false"),
        make_member_version("1", 3, 7),
        make_member_version("1.0", 8, 9),
        make_member_version("2", 1, 2, status="Compte clos"),
    ]
    source = write_tables(tmp_path / "in", {"members": members * 2})
    for _ in range(2):
        assert to_multiset(
            auditing.consent_history(spark, source, out=str(tmp_path))
        ) == to_multiset(
            [
                ("1", 1, None, january_date(5), True, False, False, False, True),
                (
                    "1",
                    2,
                    january_date(5),
                    january_date(9),
                    False,
                    False,
                    False,
                    False,
                    True,
                ),
                ("1", 3, january_date(9), None, True, False, False, False, True),
                ("2", 1, january_date(2), None, True, False, False, False, False),
            ]
        )


def test_delivery_audit_uses_point_in_time_account_state(spark, tmp_path):
    members = [
        make_member_version("left", 1, 2),
        make_member_version("left", 4, 5, "false"),
        make_member_version("young", 1, None, birth_date="2008-01-10"),
        make_member_version("closed", 1, 1, status="Compte clos"),
    ]
    # Inputs: buyer, member, day, exclusivity. Expected: finding, recall, exclusivity violation.
    cases = [
        (1, "left", 1, False, "no_account", True, False),
        (1, "left", 2, True, "ok", True, True),
        (2, "left", 5, None, "no_consent", True, False),
        (2, "young", 3, True, "minor", False, False),
        (None, "young", 20, True, "ok", False, False),
        (2, "closed", 3, False, "inactive", True, False),
        (3, "unknown", None, False, "unverifiable", True, False),
        (4, None, 3, True, "unverifiable", False, False),
    ]
    columns = ("delivery_id", "buyer_id", "member_id", "delivered_at", "exclusive")
    deliveries = [
        dict(zip(columns, (i, *case[:2], january_date(case[2]), case[3])))
        for i, case in enumerate(cases)
    ]
    source = write_tables(
        tmp_path / "in", {"members": members, "lead_deliveries": deliveries * 2}
    )
    audit_df = auditing.delivery_audit(spark, source, out=str(tmp_path))
    assert to_multiset(audit_df) == to_multiset(
        (i, *case[:2], *case[4:]) for i, case in enumerate(cases)
    )
    recall_lists = {
        folder.name: read_csv_records(folder)
        for folder in tmp_path.glob("recall_lists/buyer*")
    }
    assert recall_lists == {
        "buyer_id=1": [{"member_id": "left"}],
        "buyer_id=2": [{"member_id": "closed"}, {"member_id": "left"}],
        "buyer_id=3": [{"member_id": "unknown"}],
    }


def test_allocates_exclusive_leads_round_robin_and_shares_remainder(spark):
    today = date(2026, 5, 4)
    buyers = [{"buyer_id": n, "exclusive": n < 4 or None} for n in range(1, 6)]
    orders = [
        {"buyer_id": 1, "quota": 1, "regions": ["N", "N", None]},
        {
            "buyer_id": 2,
            "quota": 2,
            "regions": ["N"],
            "starts_on": today,
            "ends_on": today,
        },
        {"buyer_id": 2, "quota": 1, "regions": ["N", "S"]},
        {"buyer_id": 3, "quota": 2, "regions": ["N"]},
        {"buyer_id": 3, "quota": 9, "regions": ["N"], "ends_on": date(2026, 5, 3)},
        {"buyer_id": 4, "quota": 2, "regions": ["N"]},
        {"buyer_id": 5, "quota": 2**31 - 1, "regions": ["N"]},
        {"buyer_id": 6, "quota": 9, "regions": ["N"]},
    ]
    quotas = regional_quotas(
        make_source_df(spark, "buyers", buyers),
        make_source_df(spark, "buyer_orders", orders * 2),
        today,
    )
    leads_df = spark.range(11).selectExpr(
        "string(id) AS member_id", "IF(id > 0, 'N', NULL) AS region", "id AS lead_order"
    )
    past_deliveries = [
        {"member_id": "1", "exclusive": True},
        {"member_id": "2", "buyer_id": 5},
    ]
    allocations_df = allocate_leads(
        leads_df, quotas, make_source_df(spark, "lead_deliveries", past_deliveries)
    )
    expected = {1: [3], 2: [4, 6, 8], 3: [5, 7], 4: [2, 9], 5: [9, 10]}
    assert to_multiset(allocations_df) == to_multiset(
        (buyer, str(lead), "N", lead, buyer < 4)
        for buyer in expected
        for lead in expected[buyer]
    )
    shortfalls_df = unfilled_quotas(quotas, allocations_df).select(
        "buyer_id", "region", "unfilled"
    )
    assert to_multiset(shortfalls_df) == to_multiset([(2, "S", 1), (5, "N", 2**31 - 3)])


def test_buyer_lists_are_sorted_and_daily_allocation_is_idempotent(
    spark, small_folder, tmp_path
):
    def run_allocation(settings, **options):
        allocations_df = publishing.lead_allocation(
            spark, small_folder, settings, str(tmp_path), **options
        )
        return {(row.buyer_id, row.member_id): row for row in allocations_df.collect()}

    allocations = run_allocation(SETTINGS)
    for buyer in {buyer for buyer, _ in allocations}:
        folder = tmp_path / "buyer_lists" / f"buyer_id={buyer}"
        exported_order = [
            int(row["lead_order"]) for row in read_csv_records(folder, "utf-8-sig")
        ]
        assert exported_order == sorted(
            row.lead_order for row in allocations.values() if row.buyer_id == buyer
        )
    assert {
        file.read_bytes()[:3] for file in tmp_path.glob("buyer_lists/*/part-*")
    } == {BOM_UTF8}

    next_day_settings = replace(SETTINGS, as_of=SETTINGS.as_of + timedelta(days=1))
    assert run_allocation(SETTINGS, byte_order_mark=False) == allocations
    assert {
        file.read_bytes()[:3] for file in tmp_path.glob("buyer_lists/*/part-*")
    } == {b"mem"}
    deliveries_df = DeliveryStore(spark, str(tmp_path)).recorded_before(
        next_day_settings.as_of.date()
    )
    assert to_multiset(deliveries_df.select("buyer_id", "member_id")) == to_multiset(
        allocations.keys()
    )
    assert not run_allocation(next_day_settings).keys() & allocations.keys()
