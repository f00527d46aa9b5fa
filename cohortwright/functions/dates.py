"""Strict date-text parsing.

A text is a date only if the whole text is ``yyyy-MM-dd`` (midnight) or
``yyyy-MM-dd HH:mm:ss`` and names a real calendar date and time.  Anything else
(empty text, surrounding spaces, 2019-02-30, 0000-00-00, 31-12-2018, words)
becomes NULL without an error, so one bad row never stops a job.  The result
is TIMESTAMP_NTZ and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?\z"


def parse_datetime_col(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of a date text column, NULL when it is not a valid date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
