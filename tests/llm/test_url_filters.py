"""Check the temporal join against a reference that replays the URL rules for each capture. All hosts are fictional."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.support import hours_after_start, collect_sorted_rows
from tradeloom.llm.url_filters import ACTIONS, filter_urls, build_validity_intervals
from tradeloom.plans.frames import literal_frame

URL_RULES_SCHEMA = (
    "pattern string, action string, category string, effective_at timestamp"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


@pytest.mark.usefixtures("either_join")
def test_applies_rules_in_effect_at_fetch_time(spark):
    rng = random.Random(5)
    hosts = ["a.example", "www.a.example", "ba.example", "b.test"]
    paths = ["", "/x", "/x/y", "/xy"]
    host_path_pairs = [(host, path) for host in hosts for path in paths]
    rules = [
        (
            *rng.choice(host_path_pairs),
            rng.choice(ACTIONS),
            hours_after_start(40 * rng.randrange(40)),
        )
        for _ in range(150)
    ]
    captures = [
        (*rng.choice(host_path_pairs), hours_after_start(20 * rng.randrange(-2, 90)))
        for _ in range(1500)
    ]

    def is_blocked(host: str, path: str, fetched_at) -> bool:
        action_by_specificity = {}
        for domain, prefix, action, effective_at in sorted(
            rules, key=lambda rule: (rule[3], ACTIONS.index(rule[2]))
        ):
            if (
                effective_at <= fetched_at
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{prefix}/")
            ):
                action_by_specificity[len(domain), len(prefix)] = action
        return [
            action
            for _, action in sorted(action_by_specificity.items())
            if action != "clear"
        ][-1:] == ["block"]

    rules_df = literal_frame(
        spark,
        [
            (host + path, action, None, effective_at)
            for host, path, action, effective_at in rules
        ],
        URL_RULES_SCHEMA,
    )
    expected = [
        (f"https://{host}{path}", fetched_at, is_blocked(host, path, fetched_at))
        for host, path, fetched_at in captures
    ]
    actual_df = filter_urls(
        literal_frame(spark, [row[:2] for row in expected], CAPTURES_SCHEMA), rules_df
    )
    assert Counter(
        collect_sorted_rows(actual_df, "url", "fetched_at", "blocked")
    ) == Counter(expected)


def test_builds_validity_intervals_from_rules(spark):
    rules = [
        ("HTTP://A.example./x/?q", "BLOCK", "spam", hours_after_start(0)),
        *[("a.example/x", "allow", None, hours_after_start(0))] * 2,
        ("a.example/x", "clear", None, hours_after_start(1)),
        ("a.example/x", "block", "malware", hours_after_start(9000)),
        ("a.example/x", "mistyped", None, hours_after_start(5)),
        ("a.example/x", None, None, hours_after_start(6)),
        ("a.example/x", "block", None, None),
        (None, "block", None, hours_after_start(0)),
        ("/x", "block", None, hours_after_start(0)),
    ]
    intervals_df = build_validity_intervals(
        literal_frame(spark, rules, URL_RULES_SCHEMA)
    )
    assert collect_sorted_rows(
        intervals_df, "pattern", "valid_from", "valid_to", "action", "category"
    ) == [
        ("a.example/x", hours_after_start(0), hours_after_start(1), "block", "spam"),
        ("a.example/x", hours_after_start(1), hours_after_start(9000), "clear", None),
        ("a.example/x", hours_after_start(9000), None, "block", "malware"),
    ]


def test_handles_edge_case_captures_and_empty_inputs(spark):
    blocked_urls = [
        " HTTPS://user:pw@WWW.Bad.Example.:8443/a#b",
        "bad.example",
        "//bad.example?x",
        "http://[::1]:80/",
    ]
    blocked_urls.append(f"http://{'a.' * 20_000}bad.example{'/b' * 20_000}")
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://bad.example@good.example/",
        "http://good.example/?to=//bad.example/",
    ]
    rows = [
        *((url, hours_after_start(1)) for url in blocked_urls + allowed_urls),
        ("bad.example", None),
    ]
    rules_df = literal_frame(
        spark,
        [
            (host, "block", "spam", hours_after_start(1))
            for host in ("bad.example", "[::1]")
        ],
        URL_RULES_SCHEMA,
    )
    captures_df = with_conflicting_columns(
        literal_frame(spark, rows, CAPTURES_SCHEMA), "blocked", "action"
    )
    actual = filter_urls(captures_df, rules_df).collect()
    assert [row.blocked for row in actual] == [True] * 5 + [False] * 6
    assert_conflicting_columns_unchanged(actual, "action")
    assert (
        collect_sorted_rows(filter_urls(captures_df, rules_df.limit(0)), "blocked")
        == [(False,)] * 11
    )
    assert filter_urls(captures_df.limit(0), rules_df).isEmpty()
