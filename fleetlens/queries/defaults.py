"""Default dates, timestamps and thresholds for the built-in queries."""

from datetime import date, datetime

from fleetlens.operators.snapshot import SessionThresholds

AS_OF = datetime(2025, 3, 10, 8)
REPORT_DAY = date(2025, 3, 9)
MONITORED_SINCE = datetime(2025, 3, 8)
TRAIN_UNTIL = datetime(2025, 3, 7)

HEAVY_USAGE_THRESHOLDS = SessionThresholds(
    elapsed_s=600,
    cpu_s=60,
    logical_reads=600_000,
    physical_reads=700,
    page_writes=90,
    temp_mb=200,
    requested_kb=262_144,
    blocking_s=300,
)
