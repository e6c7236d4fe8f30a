"""SQL fragments shared by the plans' equivalent DuckDB queries."""

from pulsemill.periods import Period
from pulsemill.plans.defaults import COMPLETE_DAYS, REPORT_WINDOW, RUN_DATE


def period_filter_sql(period: Period, column: str = "time") -> str:
    """Build a SQL predicate that matches rows within ``period``."""
    return f"{column}::DATE BETWEEN DATE '{period.first}' AND DATE '{period.last}'"


def unpivot_dimensions_sql(relation: str) -> str:
    """Build SQL that unpivots gender, age and OS into ``dimension`` and ``dimension_value``."""
    return f"""(
    SELECT *, 'gender' AS dimension, gender::VARCHAR AS dimension_value FROM {relation}
    UNION ALL SELECT *, 'age', age::VARCHAR FROM {relation}
    UNION ALL SELECT *, 'os', os FROM {relation})"""


YESTERDAY = period_filter_sql(Period.yesterday(RUN_DATE))
IN_REPORT_WINDOW = period_filter_sql(REPORT_WINDOW)
IN_COMPLETE_DAYS = period_filter_sql(COMPLETE_DAYS)
BEFORE_RUN_DATE = f"time < DATE '{RUN_DATE}'"

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

COMBINED_LOGS = """(
    SELECT 'feed' AS log, * FROM feed_actions
    UNION ALL BY NAME SELECT 'messages' AS log, * FROM message_actions)"""

USER_EVENTS = f"""(
    SELECT *, time::DATE AS day FROM {COMBINED_LOGS} WHERE user_id IS NOT NULL AND time IS NOT NULL)"""
