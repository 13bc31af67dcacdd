"""Plan each source's next incremental extraction from its job's stored cursors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from landfall.operators.incremental import CursorRule, pending_windows
from landfall.packs import PACKS
from landfall.sinks.destinations import record_request_cursors
from landfall.sinks.tables import Warehouse

_LOOKBACK_RULE = CursorRule(lookback=timedelta(minutes=5))
_WEEK = timedelta(days=7)

# Each source's lookback for late-arriving changes and maximum time window per request.
CURSOR_RULES = {
    **{
        resource.table: CursorRule()
        for pack in PACKS.values()
        for resource in pack.resources
        if resource.cursor
    },
    "attribution.reports": CursorRule(timedelta(hours=6), _WEEK),
    "chat.messages": _LOOKBACK_RULE,
    "code.comments": _LOOKBACK_RULE,
    "code.commits": CursorRule(window=_WEEK),
    "code.issues": _LOOKBACK_RULE,
    "code.pull_requests": _LOOKBACK_RULE,
    "crm.objects": CursorRule(),
    "grid.load": CursorRule(window=timedelta(days=60)),
    "imaging.studies": CursorRule(timedelta(days=1)),
    "leads.leads": _LOOKBACK_RULE,
    "polls.responses": CursorRule(),
    "product.events": CursorRule(window=_WEEK),
    "product.profiles": CursorRule(),
    "web.traffic": CursorRule(timedelta(days=3)),
}


def plan_extraction_windows(warehouse: Warehouse, job: str, now: datetime) -> DataFrame:
    """Return the next time windows to extract for each account or other scope of a job.

    If a cursor is blocked by a data gap, its windows cover that gap. Runs loaded after this call are
    assumed to cover these windows, so the first complete run lets the cursor advance again.
    """
    tables = (
        warehouse.table(f"{job}_{suffix}")
        for suffix in ("cursors", "runs", "requested")
    )
    return pending_windows(record_request_cursors(*tables), CURSOR_RULES[job], now)
