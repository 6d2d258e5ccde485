"""Default parameters for the named queries."""

from dataclasses import replace
from datetime import date

from caseledger.scope import ExtractScope

# The date of the source snapshot and the end date of its change feed.
TODAY = date(2026, 1, 15)
END_OF_FEED = date(2026, 2, 14)

SCOPE = ExtractScope(work_groups=(10, 20, 40, 70), today=TODAY)
NEXT_SCOPE = replace(SCOPE, today=END_OF_FEED)
LIVE_SCOPE = replace(NEXT_SCOPE, held_back_days=0)
BACKFILL_SCOPE = replace(
    SCOPE, start_date=date(2025, 3, 1), today=date(2025, 6, 1), held_back_days=0
)

REPORT_YEAR = 2025

# Models are trained on data available before this date and evaluated on later data.
TRAINING_END = date(2025, 10, 1)
