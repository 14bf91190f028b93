"""Default parameters for the built-in queries. Every job also accepts them as arguments."""

from datetime import date, datetime

# Snapshot timestamp of the custody extracts.
AS_OF = datetime(2025, 3, 1, 12)

# Date range of the saved report pages.
FIRST_REPORT_DAY = date(2025, 2, 15)
LAST_REPORT_DAY = date(2025, 2, 28)

# Courts and source facilities whose inmates are eligible for transfer.
TRANSFER_COURTS = "DST1,DST2,MUN01"
TRANSFER_LOCATIONS = "MAIN JAIL,WORK CENTER"
