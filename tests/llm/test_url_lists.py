import random

from landfall.llm.url_lists import classify_captures, validity_intervals
from tests.builders import at
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated timestamp, expires timestamp"


def _make_entries_df(spark, *rows):
    return spark.createDataFrame(
        [(*row[:3], at(row[3]), at(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def _make_captures_df(spark, *rows):
    return spark.createDataFrame(
        [(url, at(time)) for url, time in rows], "url string, fetched_at timestamp"
    )


def test_builds_non_overlapping_validity_intervals(spark):
    entries_df = _make_entries_df(
        spark,
        *[("l", "A.test.", "block", 1, None)] * 2,
        ("l", "http://a.test/", "block", 3, 4),
        ("l", "a.test", "block", 3, 5),
        ("l", "a.test", "allow", 3, None),
        ("l", "a.test", "block", 7, None),
        ("l", "a.test", "remove", 7, None),
        ("l", "a.test", "block", 8, 8),
        ("l", "a.test", "allow", 9, None),
        (None, "a.test", "block", 2, None),
        ("l", None, "block", 2, None),
        ("l", "", "block", 2, None),
        ("l", "a.test", "ponder", 2, None),
        ("l", "a.test", None, 2, None),
        ("l", "a.test", "block", None, None),
    )
    expected = [("block", 1, 3), ("block", 3, 5), ("allow", 9, None)]
    assert_rows(
        validity_intervals(entries_df),
        [
            ("l", "a.test", action, at(start), at(end))
            for action, start, end in expected
        ],
    )


def test_most_specific_active_entry_takes_precedence(spark):
    entries_df = _make_entries_df(
        spark,
        ("spam", "a.test", "block", 10, 20),
        ("fine", "www.a.test/docs", "allow", 15, None),
        ("fine", "tie.test", "allow", 0, None),
        ("adult", "tie.test", "block", 0, None),
    )
    cases = {
        ("http://a.test", 9): (False, 0, None),
        ("HTTPS://me:pw@WWW.A.test:8080/docs/x?q#f", 10): (True, 1, "a.test"),
        ("www.a.test/docs/x", 15): (False, 2, "www.a.test/docs"),
        ("http://www.a.test/docs2", 19): (True, 1, "a.test"),
        ("http://" + "x." * 50_000 + "a.test" + "/y" * 50_000, 19): (True, 1, "a.test"),
        ("http://a.test", 20): (False, 0, None),
        ("http://nota.test/a.test?u=@a.test", 15): (False, 0, None),
        ("//tie.test", 1): (True, 2, "tie.test"),
        ("http://a.test", None): (False, 0, None),
        (None, 15): (False, 0, None),
        ("", 15): (False, 0, None),
    }
    classified_df = classify_captures(
        with_conflicting_columns(
            _make_captures_df(spark, *cases, *cases), "blocked capture row"
        ),
        entries_df,
    )
    assert_rows(
        classified_df.select(
            "url", "fetched_at", "blocked", "n_active", "pattern", "capture"
        ),
        [(url, at(time), *expected, "mine") for (url, time), expected in cases.items()]
        * 2,
    )


def test_paths_are_normalized_before_matching(spark):
    patterns = ["a.test/ads", "a.test/caf%C3%A9/a+b", "a.test/%e9"]
    blocked_paths = [
        "/%61%44s/1",
        "/./ads",
        "/x/y/../../ads",
        "/../ads",
        "/x/%2E%2e/ads/100%",
        "/CAFÉ/a%2Bb",
        "/café/%61+b",
        "/%E9",
        "/x" * 20_000 + "/.." * 20_000 + "/ads" + "/y" * 5_000,
    ]
    allowed_paths = [
        "/ads/..",
        "/ads/../news",
        "/ads%2Fx",
        "/ads%3Fx",
        "/%2561ds",
        "/café/a%20b",
        "/%e8",
        "/ads%",
    ]
    classified_df = classify_captures(
        _make_captures_df(
            spark,
            *((f"http://a.test{path}", 1) for path in blocked_paths + allowed_paths),
        ),
        _make_entries_df(
            spark, *(("l", pattern, "block", 0, None) for pattern in patterns)
        ),
    )
    expected = [
        (f"http://a.test{path}", path in blocked_paths)
        for path in blocked_paths + allowed_paths
    ]
    assert_rows(classified_df.select("url", "blocked"), expected)


def test_classification_matches_brute_force_with_domain_skew(spark, many_blocks):
    rng = random.Random(3)
    changes = {
        time: rng.choice(["block", "remove"]) for time in rng.sample(range(500), 60)
    }
    fetch_times = [rng.randrange(600) for _ in range(400)] + [250] * 300
    classified_df = classify_captures(
        _make_captures_df(
            spark, *(("http://m.busy.test/", time) for time in fetch_times)
        ),
        _make_entries_df(
            spark,
            *(
                ("l", "busy.test", action, time, None)
                for time, action in changes.items()
            ),
        ),
    )
    active_actions = [
        changes.get(
            max(
                (changed_at for changed_at in changes if changed_at <= time),
                default=None,
            )
        )
        for time in fetch_times
    ]
    assert_rows(
        classified_df.select("fetched_at", "blocked"),
        [(at(t), action == "block") for t, action in zip(fetch_times, active_actions)],
    )


def test_handles_empty_tables(spark):
    assert_rows(
        classify_captures(
            _make_captures_df(spark, ("a.test", 1)), _make_entries_df(spark)
        ).select("blocked"),
        [(False,)],
    )
    assert (
        classify_captures(
            _make_captures_df(spark),
            _make_entries_df(spark, ("l", "a.test", "block", 0, None)),
        ).collect()
        == []
    )
