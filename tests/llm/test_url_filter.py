"""Test validity intervals and the as-of join against a change log replay. Hosts are synthetic."""

import random
from datetime import datetime

from starloom.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tests.support import bag, make_df


def day(day_of_month: int | None) -> datetime | None:
    return None if day_of_month is None else datetime(2024, 1, day_of_month)


def make_intervals_df(spark, changes: list[tuple]):
    schema = """list_name string, entry string, action string,
        effective_at timestamp_ntz, expires_at timestamp_ntz"""
    return build_validity_intervals(
        make_df(spark, schema, [(*c[:3], day(c[3]), day(c[4])) for c in changes])
    )


def make_captures_df(spark, rows: list[tuple]):
    timestamped_rows = [
        (page_id, url, day(fetch_day)) for page_id, url, fetch_day in rows
    ]
    conflicting_cols = (
        f"'extra' AS {name}" for name in ("host", "row", "capture", "verdict", "serial")
    )
    pages_df = make_df(
        spark, "page_id bigint, url string, fetched_at timestamp_ntz", timestamped_rows
    )
    return pages_df.selectExpr("*", *conflicting_cols)


def test_changes_become_half_open_intervals(spark):
    changes = [
        ("x", "A.test/", "block", None, None),
        ("x", "a.test", "remove", 3, None),
        ("x", "a.test", "allow", 5, None),
        ("x", "a.test", "block", 5, 7),
        ("x", "a.test", "block", 5, 7),
        ("x", "a.test", "allow", 9, None),
        ("x", "a.test", "unknown", 10, None),
        ("x", None, "block", 1, None),
        (None, "b.test", "block", 4, 2),
    ]
    result_df = make_intervals_df(spark, changes).selectExpr(
        "entry", "action", "day(valid_from)", "day(valid_to)"
    )
    expected = [
        ("a.test", "block", None, 3),
        ("a.test", "block", 5, 7),
        ("a.test", "allow", 9, None),
    ]
    assert bag(result_df) == bag(expected)


def test_capture_classification_matches_change_log_replay(spark, either_size):
    rng = random.Random(5)
    hosts = ["a.test"] * 5 + ["w.a.test", "x.w.a.test", "wa.test", "b.test"]
    paths = ["", "", "/p", "/p/q", "/pq"]

    def generate_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    changes = [
        (
            rng.choice("xy"),
            generate_url(),
            rng.choice(ACTIONS),
            rng.randint(3, 25),
            rng.randint(5, 30),
        )
        for _ in range(90)
    ]
    rows = [(i, generate_url(), rng.randint(1, 31)) for i in range(1500)]
    expected = []
    for page_id, url, fetch_day in rows:
        change_log = sorted(
            (c for c in changes if c[3] <= fetch_day),
            key=lambda c: (c[3], ACTIONS.index(c[2]), c[4]),
        )
        active_rules = [
            (entry.count("."), entry.count("/"), action, name, entry)
            for name, entry, action, _, expiry in {
                change[:2]: change for change in change_log
            }.values()
            if action != "remove" and fetch_day < expiry and f".{entry}/" in f".{url}/"
        ]
        *_, action, name, entry = max(active_rules, default=(None, None, None))
        expected.append((page_id, action == "block", name, entry))
    classified_df = classify_captures(
        make_captures_df(spark, rows), make_intervals_df(spark, changes)
    )
    assert bag(classified_df.select("page_id", "blocked", "list_name", "entry")) == bag(
        expected
    )


def test_edge_case_rows(spark):
    intervals_df = make_intervals_df(
        spark, [(None, "bad.test", "block", 2, None), ("x", "[::1]", "block", 1, 9)]
    )
    blocked_rows = [
        (1, " HTTPS://user:word@WWW.Bad.Test.:8443//a?b#c ", 2),
        (2, "bad.test", None),
        (2, "bad.test", None),
        (None, "http://[::1]:80/x", 8),
        (4, f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 5),
    ]
    allowed_rows = [
        (5, "http://bad.test", 1),
        (6, "http://[::1]/", None),
        (7, "http://bad.test@good.test/bad.test?u=//bad.test", 5),
        *((8, url, 5) for url in (None, "", "not a url", "http://", "notbad.test")),
    ]
    pages_df = make_captures_df(spark, blocked_rows + allowed_rows)
    classified_df = classify_captures(pages_df, intervals_df).select("url", "blocked")
    assert bag(classified_df) == bag(
        (row[1], row in blocked_rows) for row in blocked_rows + allowed_rows
    )
    assert bag(drop_blocked(pages_df, intervals_df)) == bag(
        make_captures_df(spark, allowed_rows)
    )
    assert bag(drop_blocked(pages_df, make_intervals_df(spark, []))) == bag(pages_df)
    assert classify_captures(make_captures_df(spark, []), intervals_df).isEmpty()
