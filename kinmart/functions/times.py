"""Column expressions for dates and timezone-naive timestamps (``timestamp_ntz``).

Several of Spark's time functions convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. The functions here avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates outside the nanosecond timestamp range are data-entry errors and break downstream tools.
MIN_BIRTH_DATE = date(1677, 9, 22)
MAX_BIRTH_DATE = date(2262, 4, 11)
DAYS_PER_YEAR = 365
WEEKDAYS = ("segunda", "terça", "quarta", "quinta", "sexta", "sábado", "domingo")

_YEAR_FIRST_PATTERN = r"\A\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, using midnight for a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal."""
    return F.lit(value.isoformat()).cast("date")


def birth_date(text: Column) -> Column:
    """Parse ``dd/MM/yyyy``, or ``yyyy-MM-dd`` with an optional time. Return null if invalid or out of range."""
    text = F.trim(text.cast("string"))
    year_first = F.when(text.rlike(_YEAR_FIRST_PATTERN), F.substring(text, 1, 10))
    parsed = year_first.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
    ).try_cast("date")
    return F.when(
        parsed.between(date_literal(MIN_BIRTH_DATE), date_literal(MAX_BIRTH_DATE)),
        parsed,
    )


def age_in_years(date_of_birth: Column, as_of: date) -> Column:
    """Compute the age at ``as_of`` in whole 365-day years. Leap days make the age increment a few days early."""
    return F.floor(days_until(date_of_birth, as_of) / DAYS_PER_YEAR).cast("int")


def days_until(time: Column, as_of: date) -> Column:
    """Count the calendar days from the date of ``time`` to ``as_of``."""
    return F.datediff(date_literal(as_of), time.cast("date"))


def strict_time(value: Column) -> Column:
    """Cast ``value`` to ``timestamp_ntz``, failing the job on unparseable input regardless of ANSI mode."""
    parsed = value.try_cast("timestamp_ntz")
    error_message = F.concat(F.lit("not a time: "), value.cast("string"))
    return F.when(
        value.isNotNull() & parsed.isNull(), F.raise_error(error_message)
    ).otherwise(parsed)


def time_text(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def month_start(time: Column) -> Column:
    """Truncate ``time`` to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def month_index(time: Column) -> Column:
    """Return a sequential calendar month number, for computing differences in months."""
    return F.year(time) * 12 + F.month(time)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def newest_first(time: Column) -> Column:
    """Build a sort key for descending time with nulls last, for use inside ``min`` where ``desc`` is not allowed."""
    return F.struct(
        time.isNull().alias("undated"),
        (timestamp_ntz_literal(date(1970, 1, 1)) - time).alias("earliness"),
    )


def weekday_name(weekday: Column) -> Column:
    """Return the Portuguese name for a weekday index (Monday is 0)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)
