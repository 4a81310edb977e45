"""Default dates and periods for job parameters.

No job filters rows by the system clock, so every run is reproducible. Scheduled runs pass their own dates.
"""

from datetime import date

from tallyward.functions.dates import Period

REPORT_DATE = date(2025, 11, 9)

# Lookback windows for the alert and orphan reports, relative to the report date.
ALERT_DAYS = 90
ORPHAN_MONTHS = 12

# Incremental load ranges: rows are selected by arrival time, invoices by updated_at, responses by fetched_at.
# Batches are merged in the order listed, which need not be chronological.
FIRST_INCREMENT_DATE = date(2025, 11, 1)
INVOICE_BATCHES = (
    Period.parse("..2025-10-01"),
    Period.parse("2025-11-01.."),
    Period.parse("2025-10-01..2025-11-01"),
)
FETCH_BATCHES = (Period.parse("..2025-10-01"), Period.parse("2025-10-01.."))

# Prediction period for each model. All earlier data is used for training.
ORDER_SCORING_PERIOD = Period.parse("2025-06-01..2025-10-01")
ALERT_SCORING_PERIOD = Period.parse("2025-09-15..2025-11-01")
FORECAST_PERIOD = Period.parse("2025-09-01..2025-09-29")
CLASSIFICATION_START_DATE = date(2024, 6, 1)

# Month covered by the item audit.
AUDIT_START_DATE = date(2025, 10, 1)
AUDIT_END_DATE = date(2025, 10, 31)

# Date range to validate in the stored audit table.
AUDIT_CHECK_PERIOD = Period.parse("2025-11-01..2025-11-10")

# Audit snapshots are taken at the end of the marketplace's local day. All other dates are UTC.
AUDIT_TIME_ZONE = "America/Sao_Paulo"
