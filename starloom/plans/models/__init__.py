"""Models trained on user activity. Predictive models use only data from before a cutoff date."""

from datetime import date

DEFAULT_CUTOFF = date(2025, 3, 1)
