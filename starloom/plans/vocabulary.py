"""Domain constants shared by the jobs. Feed values are compared by exact match."""

from datetime import timedelta

LOGIN = "login"
CONVERSION = "conversion"
# Some events encode a missing type as this literal string instead of a null.
NULL_AS_TEXT = "NULL"
DEVICE_TYPES = ("Desktop", "Android", "IOS")
# Maximum time between a click and a conversion attributed to it.
ATTRIBUTION_WINDOW = timedelta(days=7)
