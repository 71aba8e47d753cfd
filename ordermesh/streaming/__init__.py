"""Incremental versions of three models, fed by Structured Streaming.

* :mod:`.milestones` -- per-order stage times, kept as runs that are merged as they grow in number
* :mod:`.complaints` -- the daily complaint summary, recomputed per touched day
* :mod:`.campaign_monthly` -- the monthly campaign funnel, recomputed per touched month
  and where orders have changed

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch to a place that its batch id gives, so a restart replays an unfinished
batch into the same place: nothing is lost and nothing is counted twice. No row is ever
dropped for arriving late.
"""

from .campaign_monthly import campaign_monthly_stream, current_campaign_monthly
from .complaints import complaints_daily_stream, current_complaints_daily
from .milestones import current_order_milestones, order_milestones_stream

__all__ = [
    "campaign_monthly_stream",
    "complaints_daily_stream",
    "current_campaign_monthly",
    "current_complaints_daily",
    "current_order_milestones",
    "order_milestones_stream",
]
