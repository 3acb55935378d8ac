"""Reports kept current over files that keep arriving."""

from marquee.streaming.credit_changes import (
    change_counts,
    credit_feed_stream,
    late_changes,
    start_change_counts,
)
from marquee.streaming.report_stream import (
    credit_stream,
    latest_result,
    publish_initial,
    start_report_stream,
)

__all__ = [
    "change_counts",
    "credit_feed_stream",
    "credit_stream",
    "late_changes",
    "latest_result",
    "publish_initial",
    "start_change_counts",
    "start_report_stream",
]
