"""Domain constants and default job parameters."""

from datetime import UTC, date, datetime, timedelta
from types import MappingProxyType

# Sign-up channels of the broadband providers that provision accounts in bulk.
PROVIDERS = ("BBNL", "BSNL")

# Device type codes counted in the reports, mapped to their display names.
PLATFORM_NAMES = MappingProxyType(
    {
        1: "Android",
        2: "iOS",
        3: "Website",
        4: "Android TV",
        5: "Fire TV Stick",
        7: "Apple TV",
        8: "LG",
        9: "Samsung",
        10: "Jio TV",
    }
)
COUNTED_TYPES = tuple(PLATFORM_NAMES)
UNKNOWN_PLATFORM = "Unknown"

# Status code for active accounts; any other status means closed.
ACTIVE_STATUS = 0

# The meta_name of download counter rows, and the platforms excluded from the downloads report.
DOWNLOADS_ROW = "APP_DOWNLOADS"
UNREPORTED_PLATFORMS = ("Roku", "Vidaa")

# Sentinel name and device type for total rows.
TOTAL_LABEL = "Total"
ALL_TYPES = -1

# UTC offset that defines the local business day.
LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own dates.
RUN_TIME = datetime(2024, 3, 10, 22, 0, tzinfo=UTC)
REPORT_DATE = RUN_TIME.date()
SERVICE_START = date(2023, 9, 1)
HISTORY_START = date(2024, 1, 15)
