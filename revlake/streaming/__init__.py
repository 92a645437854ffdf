"""Structured Streaming jobs that consume the change feed and incrementally update stored tables."""

from revlake.streaming.daily_change_stream import DailyTotals
from revlake.streaming.quiet_repo_alerts import QuietAlerts
from revlake.streaming.work_session_stream import WorkSessions

__all__ = ["DailyTotals", "QuietAlerts", "WorkSessions"]
