"""Default dates and symbols. Jobs never read the system clock, so past runs are reproducible."""

from datetime import date

HISTORY_START = date(2018, 1, 1)
LOOKBACK_DAYS = 3
FIRST_DAILY_LOAD = date(2026, 4, 8)

# Named queries run as of RUN_DATE, at which point REPORT_DATE is the last fully ingested day.
RUN_DATE = date(2026, 6, 3)
REPORT_DATE = date(2026, 6, 1)

BENCHMARK = "ZQOR-USD"
