"""Default dates and parameters for reports, jobs and models."""

from datetime import date
from types import MappingProxyType

AS_OF = date(2024, 11, 15)
STATEMENT_DATE = date(2024, 11, 30)
CLOSING_DATE = date(2024, 12, 31)

# The ledger covers HISTORY_START (inclusive) to HISTORY_END (exclusive).
HISTORY_START = date(2022, 1, 1)
HISTORY_END = date(2024, 12, 1)

# Train/test cutoffs: models train on earlier dates and are evaluated from the cutoff onward.
HOLDOUT_START = date(2024, 1, 1)
FORECAST_START = date(2024, 9, 1)
NEW_MEMBER_HOLDOUT_START = date(2023, 3, 1)

# Defaults for the one-time cleanup and reorganization. The CLI requires explicit values instead.
MAX_CHARGE_NO = 100_000
CLOSED_REGIONS = (3, 4)
NEW_REGION_NUMBERS = MappingProxyType({1: 2, 2: 1, 4: 40})
