"""Default job parameters. Every job takes these as keyword arguments."""

from __future__ import annotations

import datetime as dt

# Days by which a contracted span is widened before billing lines are tested
# against it, to absorb late or early contract data entry.
GRACE_DAYS = 3
# Customers with an email at this domain are internal and excluded.
INTERNAL_DOMAIN = "internal.example"
# The subscription audit reviews months from this date on.
AUDIT_SINCE = dt.date(2020, 1, 1)
# CRM account link of the audit: prefix + account id + suffix.
ACCOUNT_URL_PREFIX = "https://crm.example/lightning/r/Account/"
ACCOUNT_URL_SUFFIX = "/related/Contracts/view"
# Review flag threshold for a single line's MRR, in major units.
HIGH_MRR = 5000.0
RENEWAL_HORIZON_DAYS = 90
TOP_K = 10
LATE_DAYS = 30
GRACE_SETTINGS = (0, 3, 7, 14, 30)
# Least share of common name pieces for suggesting a CRM account.
MIN_SIMILARITY = 0.5
# Days into the next month after which a month's books are closed.
CLOSE_DAYS = 5
