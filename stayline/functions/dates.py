"""Date parsing and arithmetic. All values are timezone-naive, so results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.functions.values import quoted

# Raw timestamps look like 01JAN2020:00:00:00.000, and raw months like 202407, 2024/07 or 2024/7.
TIMESTAMP_PATTERN = (
    r"\A\d{1,2}[A-Za-z]{3}(?!0000)\d{4}:\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}\z"
)
PERIOD_PATTERN = r"\A(?!0000)\d{4}(0?[1-9]|1[0-2])\z"
MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def parse_timestamp(column: str) -> Column:
    """A column of delivered timestamps as `timestamp_ntz`; null for other text or an impossible date.

    The text is rearranged into ISO order and cast. A format string would go through the session's
    time zone and move the times that fall into a daylight-saving gap.
    """
    text = quoted(column)
    day = f"substring_index({text}, ':', 1)"
    time = f"substring_index({text}, ':', -3)"
    month = f"string(find_in_set(upper(substr({day}, -7, 3)), '{MONTH_NAMES}'))"
    iso = f"concat(substr({day}, -4), '-', {month}, '-', substr(lpad({day}, 9, '0'), 1, 2), ' ', {time})"
    return F.expr(
        f"if({text} rlike r'{TIMESTAMP_PATTERN}', try_cast({iso} as timestamp_ntz), null)"
    )


def parse_period(column: str) -> Column:
    """Parse raw year-month values as the first day of the month, returning null for malformed input."""
    digits = f"replace(string({quoted(column)}), '/')"
    year = f"try_cast(substr({digits}, 1, 4) as int)"
    month = f"try_cast(substr({digits}, 5) as int)"
    return F.expr(
        f"if({digits} rlike r'{PERIOD_PATTERN}', make_date({year}, {month}, 1), null)"
    )


def start_of_day(day: Column | date) -> Column:
    """Return midnight at the start of the given day as `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days between two `timestamp_ntz` values, floored: -12 hours gives -1."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    return (
        truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")
    ).cast("bigint")
