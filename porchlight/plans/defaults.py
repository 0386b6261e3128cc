"""Default run parameters for the built-in plans."""

from datetime import UTC, date, datetime, time

CAMPAIGN_ID = "winback"
RUN_TS = datetime(2026, 4, 29, 5, tzinfo=UTC)
LAST_SNAPSHOT_DATE = date(2026, 4, 28)
SCORE_CHECK_TIME = time(7, 30)

# Consecutive batches per task in multi-day sends, so that each task writes to few date partitions.
LANE_LENGTH = 50
