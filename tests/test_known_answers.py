"""Test built-in queries on small handwritten datasets against manually computed results."""

import pytest

from landfall.queries import extraction, reshaping, summaries, syncs
from tests.builders import at, make_landing_df, page
from tests.compare import assert_rows


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes landing tables and returns the landing folder path."""

    def write_tables(**tables):
        for name, rows in tables.items():
            rows_with_ids = [
                {"page_id": n, "delivery_id": n} | row for n, row in enumerate(rows)
            ]
            make_landing_df(spark, name, rows_with_ids).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_activity_excludes_deleted_messages(spark, land):
    def make_message(key, second, channel="c1", **columns):
        timestamps = {"created_at": at(second), "modified_at": at(second)}
        return (
            {"message_id": key, "team_id": "t", "channel_id": channel}
            | timestamps
            | columns
        )

    names = [("team", "t", "Team"), ("channel", "c1", "One")]
    folder = land(
        chat_messages=[
            make_message(1, 1),
            make_message(2, 2),
            make_message(3, 3, "unlisted"),
            make_message(4, 4),
            make_message(4, 9, removed=True),
            make_message(5, 5, reply_to_id=1),
            make_message(6, 6, reply_to_id=1),
            make_message(7, 7, reply_to_id=2),
            make_message(8, 8, reply_to_id=2, deleted_at=at(8)),
            make_message(9, 9, reply_to_id=4),
        ],
        roster_snapshots=[
            {"entity": entity, "entity_id": key, "display_name": name, "snapshot_no": 1}
            for entity, key, name in names
        ],
    )
    threads = summaries.thread_activity(spark, folder).select(
        "rank_no", "message_id", "reply_count", "latest_reply"
    )
    assert_rows(threads, [(1, 1, 2, at(6)), (2, 2, 1, at(7))])
    channels = summaries.channel_activity(spark, folder).select(
        "rank_no", "team_name", "channel_name", "message_count"
    )
    assert_rows(channels, [(1, "Team", "One", 2), (2, "Team", None, 1)])


def test_read_resumes_after_slowest_tag_cursor(spark, land):
    readings = [("fast", 1), ("fast", 5), ("fast", 6), ("slow", 3), ("silent", None)]
    rows = [
        {"tag_webid": tag, "reading_time": at(time), "sync_run": 1}
        for tag, time in readings
    ]
    result_df = extraction.cursor_safe_resume(spark, land(sensor_readings=rows))
    assert_rows(
        result_df.select("tag_count", "resume_after", "slowest_tag", "rows_reread"),
        [(2, at(3), "slow", 2)],
    )


def test_each_mail_setting_uses_latest_valid_page(spark, land):
    folder = land(
        api_pages=[
            page("mail/settings", {"enabled": True}, parent_key="imap", sync_run=2),
            page("mail/settings", {"enabled": False}, parent_key="imap"),
            page("mail/settings", {"displayLanguage": "de"}, parent_key="language"),
            page(
                "mail/settings",
                {"displayLanguage": "fr"},
                parent_key="language",
                sync_run=2,
                http_status=500,
            ),
            page("mail/settings", "{", parent_key="pop", account="b"),
        ]
    )
    expected = [("a", None, None, True, None, "de", None), ("b", *[None] * 6)]
    assert_rows(syncs.mail_settings_sync(spark, folder), expected)


def test_profile_without_last_seen_is_retained_but_ranks_last(spark, land):
    versions = [
        ("1", "new", "2024-03-10T00:00:02Z"),
        ("1", "old", "2024-03-10 00:00:01"),
    ]
    versions += [("1", "?", None), ("2", "?", "soon")]
    profiles = [
        {"$distinct_id": key, "$properties": {"$name": name, "$last_seen": last_seen}}
        for key, name, last_seen in versions
    ]
    folder = land(api_pages=[page("product/profiles", {"results": profiles})])
    result_df = syncs.product_profiles_sync(spark, folder).select(
        "distinct_id", "name", "last_seen"
    )
    assert_rows(result_df, [("1", "new", at(2)), ("2", "?", None)])


def test_converts_keys_to_snake_case_at_every_depth(spark, land):
    definition = {
        "BrandBaseURL": "u",
        "HTMLParts": [{"QID2Text": 1}],
        "already_so": True,
    }
    result_df = reshaping.snake_case_keys(
        spark, land(api_pages=[page("survey/definition", {"result": definition})])
    )
    expected = [
        ("brand_base_url", "u"),
        ("html_parts.0.qid2_text", "1"),
        ("already_so", "true"),
    ]
    assert_rows(result_df.drop("page_id"), expected)
