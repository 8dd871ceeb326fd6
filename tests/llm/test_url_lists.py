from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.llm.url_lists import (
    ACTIONS,
    _join_candidate_intervals,
    drop_blocked,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import get_physical_plan

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(offset)


def create_entries_df(spark, rows):
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def reference_is_blocked(
    entries: list[tuple], host: str, path: str, fetch_day: int
) -> bool:
    """Return whether a capture is blocked, using the latest entry per list and pattern as of ``fetch_day``."""
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or 999)
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    matches = [(0, 0, False)]
    for _, pattern, action, _, expiry in latest_entries.values():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "remove" and fetch_day < (expiry or 999):
            matches.append((len(domain), len(prefix), action == "block"))
    return max(matches)[2]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "A.test", "block", 1, None),
        ("spam", "a.test", "block", 2, None),
        ("spam", "a.test", "block", 2, None),
        ("spam", "a.test", "remove", 4, None),
        ("spam", "*.a.test.", "BLOCK", 6, 8),
        ("spam", "a.test", "remove", 6, None),
        ("spam", "https://a.test/", "allow", 9, None),
        (None, "a.test/x/", "block", 3, None),
        ("spam", "b.test", "block", 5, 5),
        *[
            ("spam", None, "block", 1, None),
            ("spam", "", "block", 1, None),
            ("spam", "c.test", None, 1, None),
        ],
        ("spam", "c.test", "block", None, None),
    ]
    assert_same_rows(
        build_validity_intervals(create_entries_df(spark, entries)),
        [
            ("spam", "a.test", "block", day(1), day(4)),
            ("spam", "a.test", "block", day(6), day(8)),
            ("spam", "a.test", "allow", day(9), None),
            (None, "a.test/x", "block", day(3), None),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_blocked_flags_match_reference_implementation(
    spark, as_if_large, checkpointed_plans, broadcast_bytes
):
    rng = random.Random(7)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice("LM"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            start,
            expiry,
        )
        for start in rng.choices(range(20), k=80)
        for expiry in [rng.choice([None, start + rng.randint(1, 6)])]
    ]
    fetches = [
        (rng.choice(hosts[:1] * 3 + hosts), rng.choice(paths), rng.randint(-1, 25))
        for _ in range(900)
    ]
    captures_df = spark.createDataFrame(
        [
            (f"https://{host}{path}", day(fetch_day))
            for host, path, fetch_day in fetches
        ],
        CAPTURES_SCHEMA,
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_entries_df(spark, entries), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (
            f"https://{host}{path}",
            day(fetch_day),
            reference_is_blocked(entries, host, path, fetch_day),
        )
        for host, path, fetch_day in fetches
    ]
    assert_same_rows(flagged_df.select("url", "fetched_at", "blocked"), expected)
    plans = "".join([get_physical_plan(flagged_df), *checkpointed_plans])
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert ("BroadcastHashJoin" in plans) == bool(broadcast_bytes)


def test_interval_join_limits_fan_out_for_hot_host(spark):
    days = range(3000)
    entries_df = create_entries_df(
        spark,
        [
            (None, "a.test", "remove" if start % 3 else "block", start, None)
            for start in days
        ],
    )
    fetch_days = [-(10**4), *days, 10**6]
    captures_df = spark.createDataFrame(
        [("a.test", day(offset)) for offset in fetch_days], CAPTURES_SCHEMA
    )
    blocked_df = (
        flag_blocked_captures(captures_df, entries_df)
        .where("blocked")
        .select("fetched_at")
    )
    assert_same_rows(blocked_df, [(day(offset),) for offset in days[::3]])

    probes_df = captures_df.select(
        F.col("url").alias("pattern"),
        F.struct(F.col("fetched_at").alias("at")).alias("key"),
    )
    assert _join_candidate_intervals(
        probes_df, build_validity_intervals(entries_df), 1 << 20
    ).count() <= 2 * len(fetch_days)


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    blocked_urls = [
        "HTTP://user:pw@WWW.A.Test.:8080/x?y#z",
        "a.test",
        "//a.test?b.test",
        "http://[::1]:80/",
    ]
    blocked_urls.append("a.test" + "/p" * 9000)
    unblocked_urls = [None, "", "not a url", "http:///x"]
    unblocked_urls += [
        "http://b.test/a.test",
        "http://a.test@b.test",
        "http://b.test?@a.test",
    ]
    rows = [(url, day(1)) for url in blocked_urls + unblocked_urls] + [("a.test", None)]
    colliding_columns = dict.fromkeys(("key", "blocked", "row"), F.lit("mine"))
    captures_df = spark.createDataFrame(rows, CAPTURES_SCHEMA).withColumns(
        colliding_columns
    )
    entries_df = create_entries_df(
        spark,
        [("spam", "a.test", "block", 0, None), ("spam", "[::1]", "block", 0, None)],
    )
    actual_df = flag_blocked_captures(captures_df, entries_df).select(
        "url", "key", "blocked"
    )
    assert_same_rows(
        actual_df,
        [
            (url, "mine", url in blocked_urls and fetched_at is not None)
            for url, fetched_at in rows
        ],
    )
    assert_same_rows(
        drop_blocked(captures_df, entries_df),
        [(*row, "mine", "mine", "mine") for row in rows[len(blocked_urls) :]],
    )


def test_handles_empty_entries_and_empty_captures(spark):
    captures_df = spark.createDataFrame([("a.test", day(1))], CAPTURES_SCHEMA)
    assert_same_rows(
        flag_blocked_captures(captures_df, create_entries_df(spark, [])),
        [("a.test", day(1), False, *[None] * 5)],
    )
    assert (
        flag_blocked_captures(
            captures_df.limit(0),
            create_entries_df(spark, [("spam", "a.test", "block", 0, None)]),
        ).collect()
        == []
    )
