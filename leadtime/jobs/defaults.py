"""Default parameters of the batch jobs.

Jobs over a stored history take their clock as an argument.  Without one they use a
fixed moment inside the loaded history, so that two runs over the same files give the
same answer; pass ``as_of`` (whole Unix seconds) to serve any other moment.
"""

from __future__ import annotations

import calendar
import datetime as dt


def utc_seconds(text: str) -> int:
    """Unix seconds of an ISO date-time read as UTC."""
    return calendar.timegm(dt.datetime.fromisoformat(text).timetuple())


# 2025-04-01 12:53 UTC: the default clock of the serving and report jobs.
AS_OF = 1743511980
# Default range for the range jobs: 2025-03-30 00:00 to 2025-04-06 00:00 UTC.
RANGE_START = 1743292800
RANGE_END = 1743897600
# Default horizon of the next-hours job, the longest allowed.
HOURS = 168
# Default replay period of the this-time-tomorrow replay: every hour of 2025-04-01 .. 2025-04-07.
REPLAY_FIRST = utc_seconds("2025-04-01T00:00:00")
REPLAY_LAST = utc_seconds("2025-04-07T23:00:00")
# Train/test boundary of the rain classifier: buckets before 2025-05-10 00:00 UTC train it.
RAIN_SPLIT = utc_seconds("2025-05-10T00:00:00")
