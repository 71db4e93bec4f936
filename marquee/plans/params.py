"""Standard parameters of the ready-made jobs.

The snapshot of the state tables is taken at :data:`SNAPSHOT`; reports run "as of" it, the
revenue reports cover the first half of 2024 and the dashboard looks at the evening of
30 November 2024.
"""

import datetime as dt

SNAPSHOT = dt.datetime(2024, 12, 1, 0, 0, 0)
SNAPSHOT_MILLIS = 1733011200000
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 6, 30)
PLANNING_START = dt.date(2024, 12, 1)
PLANNING_END = dt.date(2024, 12, 31)
DASHBOARD_AS_OF = dt.datetime(2024, 11, 30, 18, 0, 0)
COUNTER_EMAIL = "banve.taiquay@rapchieu.example"
TICKET_SEARCH_TERM = "nguyễn"
USER_SEARCH_TERM = "trần"
TOP_K = 5
USERS_PAGE_SIZE = 10
CHECKINS_PAGE_SIZE = 20
