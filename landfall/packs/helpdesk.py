"""Helpdesk pack: tickets, comments, users, organizations, articles and related resources."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import keep_number_text
from landfall.operators.reshape import explode_typed_children
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sources.pages import PAGE_ORDER, RECORD

_COMMON = "id bigint, created_at timestamp, updated_at timestamp"


def _export_resource(name: str, fields: str) -> Resource:
    """Build an incremental export resource with a cursor in epoch seconds."""
    return Resource(
        f"helpdesk.{name}",
        f"helpdesk/{name}",
        f"{_COMMON}, {fields}",
        listed=name,
        mode="cdc",
        cursor="updated_at",
        cursor_unit=F.unix_seconds,
        keep_record=True,
    )


def _directory_resource(name: str, fields: str) -> Resource:
    """Build an export resource that uses the exact last update time as its cursor and keeps custom fields verbatim."""
    overrides = {"landing": "listing_pages", "rewrite": keep_number_text}
    return replace(
        _export_resource(name, fields),
        cursor_unit=F.lit,
        caps_cursor=False,
        **overrides,
    )


def comments_of(events: DataFrame) -> DataFrame:
    """Extract comments from the `child_events` of ticket audit events."""
    return explode_typed_children(
        events,
        RECORD,
        "child_events",
        kind=("event_type", "Comment"),
        schema=f"{_COMMON}, ticket_id bigint, author_id bigint, public boolean, body string",
        inherited=("id", "ticket_id", "created_at", "updated_at"),
    )


TICKETS = _export_resource(
    "tickets",
    """
    subject string, description string, type string, status string, priority string,
    requester_id bigint, assignee_id bigint, via struct<channel string, source map<string, string>>,
    tags array<string>, custom_fields array<map<string, string>>""",
)
COMMENTS = Resource(
    "helpdesk.comments",
    "helpdesk/ticket_events",
    schema=None,
    listed="ticket_events",
    mode="cdc",
    cursor="updated_at",
    ties=(*PAGE_ORDER, "child_position"),
    cursor_unit=F.unix_seconds,
    reshape=comments_of,
)
USERS = _directory_resource(
    "users",
    """
    name string, email string, phone string, locale string, time_zone string, external_id string,
    role string, active boolean, suspended boolean, verified boolean, organization_id bigint,
    last_login_at timestamp, user_fields map<string, string>, tags array<string>""",
)
ORGANIZATIONS = _directory_resource(
    "organizations",
    """
    name string, domain_names array<string>, external_id string, details string, notes string,
    group_id bigint, shared_tickets boolean, shared_comments boolean,
    organization_fields map<string, string>, tags array<string>""",
)
RESOURCES = (
    TICKETS,
    COMMENTS,
    USERS,
    ORGANIZATIONS,
    _directory_resource(
        "articles",
        """
        title string, body string, locale string, author_id bigint, section_id bigint, html_url string,
        draft boolean, promoted boolean, vote_sum bigint, vote_count bigint, label_names array<string>""",
    ),
    _directory_resource(
        "brands", "name string, subdomain string, brand_url string, active boolean"
    ),
    _directory_resource(
        "groups", "name string, description string, is_public boolean, deleted boolean"
    ),
    _directory_resource(
        "topics",
        "name string, description string, html_url string, follower_count bigint",
    ),
)

PACK = Pack("helpdesk", resources=RESOURCES)
