"""Tests for monthly accounting and retention against hand-computed results, including reruns and crash recovery."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import count
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from tests.building import (
    DAY,
    naive_ts,
    event,
    make_df,
    message,
    make_messages_df,
    make_raw_df,
    utc_ts,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from usage_ledger.analytics.allocation import allocate_bills
from usage_ledger.plans.retention import EventHistory
from usage_ledger.schemas import INPUT_TABLES
from usage_ledger.sources.versioned import VersionedTable
from usage_ledger.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
JANUARY_ENDS, FEBRUARY_ENDS = 31 * DAY, 60 * DAY

_charge_id_counter = count(1)


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path))


def make_charge(
    request_id: str | None,
    usd: str | None,
    seconds: float = 0,
    provider: str = "openai",
) -> dict:
    charge = {
        "charge_id": next(_charge_id_counter),
        "provider": provider,
        "request_id": request_id,
    }
    return charge | {"amount_usd": usd and Decimal(usd), "charged_at": utc_ts(seconds)}


def make_charges_df(spark, *charges: dict):
    return make_df(spark, INPUT_TABLES["provider_charges"], list(charges))


def make_message_at(payload, seconds: float) -> dict:
    return message(payload) | {"appended_at": utc_ts(seconds)}


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_allocations_sum_to_bill_total_and_are_within_a_cent_of_exact_shares(spark):
    rng, bills = Random(1), {}
    for bill_id in range(300):
        step, max_steps = rng.choice([(1, 10**7), (500_000, 9), (1, 10**16)])
        teams = rng.sample([None, *"abcdefg"], rng.randint(1, 8))
        bills[str(bill_id)] = {
            team: Decimal(step * rng.randint(-max_steps // 2, max_steps)).scaleb(-8)
            for team in teams
        }
    rows = [
        (bill, JANUARY, team, usd)
        for bill, amounts in bills.items()
        for team, usd in amounts.items()
    ]
    team_amounts_df = spark.createDataFrame(
        rows, "provider string, bill_month date, team string, amount_usd decimal(38,8)"
    )
    allocations = collect_dicts(allocate_bills(team_amounts_df))
    for bill, amounts in bills.items():
        shared_cost, direct_costs = Fraction(amounts.get(None, 0)), {
            team: Fraction(usd) for team, usd in amounts.items() if team
        }
        positive_total = sum(usd for usd in direct_costs.values() if usd > 0)
        exact_shares = {
            team: usd + (shared_cost * usd / positive_total if usd > 0 else 0)
            for team, usd in direct_costs.items()
        }
        exact_shares |= {} if positive_total else {None: shared_cost}
        payable = {
            row["team"]: row["payable_usd"]
            for row in allocations
            if row["provider"] == bill
        }
        assert payable.keys() == exact_shares.keys()
        assert all(
            abs(Fraction(payable[team]) - exact_shares[team]) < Fraction(1, 100)
            for team in exact_shares
        )
        assert sum(payable.values()) == sum(amounts.values()).quantize(
            Decimal("0.01"), "ROUND_HALF_UP"
        )


def make_late_messages_df(spark):
    resent = event(10, cost_usd=1.0)
    anonymous = event(20, request_id="", team=None, cost_usd=None)
    return make_messages_df(
        spark,
        *[
            make_message_at(resent, JANUARY_ENDS + DAY),
            make_message_at(resent, 11),
            make_message_at(resent, FEBRUARY_ENDS + DAY),
        ],
        make_message_at(resent | {"team": " Data"}, JANUARY_ENDS + 119.999),
        make_message_at(event(30, cost_usd=4.0), JANUARY_ENDS + 120),
        make_message_at(event(JANUARY_ENDS, cost_usd=8.0), JANUARY_ENDS - 1),
        *[
            make_message_at(anonymous, FEBRUARY_ENDS + DAY),
            make_message_at(anonymous, FEBRUARY_ENDS + DAY),
        ],
        *[make_message_at(event(None), 0), make_message_at("no event", 0)],
    )


EXPECTED_LEDGER = [
    (JANUARY, JANUARY, "data", False, 2, 2000, 1000, 2),
    (FEBRUARY, JANUARY, "data", True, 1, 1000, 500, 4),
    (FEBRUARY, FEBRUARY, "data", False, 1, 1000, 500, 8),
    (MARCH, JANUARY, None, True, 2, 2000, 1000, 0),
]


def collect_daily_spend(spark, history: EventHistory) -> list[tuple]:
    return collect_sorted_tuples(
        history.spend(spark), "store", "event_date", "team", "calls", "cost_usd"
    )


def test_retention_aggregates_expired_partitions_without_rewriting_others(
    spark, warehouse
):
    replayed = event(DAY - 0.001, cost_usd=1.0, event_at=utc_ts(5 * DAY))
    retained_events = [
        event(DAY, team=" ML", cost_usd=2.0, event_at=utc_ts(0)),
        event(None, team=None, cost_usd=None),
    ]
    history = EventHistory(warehouse)
    history.add(
        make_raw_df(
            spark,
            replayed,
            replayed,
            event(0, team="DATA ", cost_usd=None),
            *retained_events,
        )
    )
    mtimes_before = get_parquet_mtimes(history.events.path)
    assert history.retire(spark, naive_ts(31 * DAY + 5)) == [JANUARY]
    assert history.retire(spark, naive_ts(31 * DAY + 5)) == []
    assert collect_daily_spend(spark, history) == [
        ("archive", JANUARY, "data", 3, 2),
        ("events", None, None, 1, 0),
        ("events", date(2024, 1, 2), "ml", 1, 2),
    ]
    assert_same_rows(history.events.read(spark), make_raw_df(spark, *retained_events))
    assert not {"id", "user_id", "request_id"} & set(
        history.archive.read(spark).columns
    )
    assert get_parquet_mtimes(history.events.path) == mtimes_before
    assert [
        Path(partition_dir).name for partition_dir in history.events.superseded(spark)
    ] == ["utc_day=2024-01-01"]


@pytest.mark.parametrize("failing_step", ["replace_days", "drop_days"])
def test_events_are_counted_once_after_interrupted_archival_and_late_arrivals(
    spark, warehouse, failing_step
):
    history = EventHistory(warehouse)
    history.add(make_raw_df(spark, event(0, cost_usd=1.0), event(DAY, cost_usd=2.0)))
    with patch.object(
        VersionedTable, failing_step, side_effect=OSError("lost")
    ), pytest.raises(OSError):
        history.retire(spark, naive_ts(2 * DAY), timedelta(days=1))
    assert collect_sorted_tuples(history.spend(spark), "event_date", "cost_usd") == [
        (JANUARY, 1),
        (date(2024, 1, 2), 2),
    ]
    history.add(make_raw_df(spark, event(5, cost_usd=4.0)))
    history.retire(spark, naive_ts(2 * DAY), timedelta(days=1))
    assert collect_daily_spend(spark, history) == [
        ("archive", JANUARY, "data", 2, 5),
        ("events", date(2024, 1, 2), "data", 1, 2),
    ]


def test_retention_clamps_out_of_range_timestamps_to_min_and_max_dates(
    spark, warehouse
):
    history = EventHistory(warehouse)
    history.add(
        make_raw_df(
            spark, *(event(event_ts=millis) for millis in (-(2**63), -1, 2**63 - 1))
        )
    )
    history.retire(spark, JANUARY)
    assert collect_sorted_tuples(history.spend(spark), "store", "event_date") == [
        ("archive", date.min),
        ("archive", date(1969, 12, 31)),
        ("events", date.max),
    ]
