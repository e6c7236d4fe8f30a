"""Default dates, periods and time zones for the plans."""

from datetime import date

from pulsemill.periods import Period

RUN_DATE = date(2024, 1, 31)
FIRST_LOGGED_DAY = date(2023, 12, 18)

COMPLETE_DAYS = Period(FIRST_LOGGED_DAY, Period.yesterday(RUN_DATE).last)
COMPLETE_WEEKS = Period.starting(FIRST_LOGGED_DAY, len(COMPLETE_DAYS) // 7 * 7)
REPORT_WINDOW = Period.report_window(RUN_DATE)

TIME_ZONES = ("UTC", "Asia/Kolkata", "America/New_York")
