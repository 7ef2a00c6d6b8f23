"""Date and time expressions that use UTC regardless of the session time zone."""

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(timestamp: str, bucket_micros: int) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {bucket_micros})) DIV {bucket_micros})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, MICROS_PER_DAY)}))"


def utc_midnight(date: str) -> str:
    """Return the timestamp at the start of a date in UTC."""
    return f"timestamp_micros(unix_date({date}) * {MICROS_PER_DAY})"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def months_spanned(start_ts: str, end_ts: str) -> str:
    """Return the first day of each UTC month from `start_ts` through the later `end_ts`, inclusive."""
    start_month = month_start(utc_date(start_ts))
    end_month = month_start(utc_date(end_ts))
    return f"transform(sequence(0, int(months_between({end_month}, {start_month}))), _later -> add_months({start_month}, _later))"
