"""Default job settings, and helpers to parse and validate caller-supplied values.

Default timestamps are fixed rather than read from the clock, so a job called with only a source is
reproducible. Scheduled runs pass their own timestamps, and the CLI requires them.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

from callscope.errors import SettingError

TimestampLike = datetime | str
DateLike = date | str

AS_OF = datetime(2025, 6, 30, 12, tzinfo=UTC)
RECENT_DAYS = 30
TOP_CONTRACTS = 100
TOP_PROTOCOLS = 10
TRAIN_BEFORE = date(2025, 6, 1)
RANKING_TIMESTAMPS = ("2025-06-01", "2025-06-30", "2025-06-15")
TRANSACTION_LOAD_CUTOFFS = ("2025-06-01", "2025-06-20")
LOOKUP_LOAD_CUTOFFS = ("2025-01-01", "2025-05-01")

# Typical free-tier rate limits for a block explorer and a node, in requests per second.
EXPLORER_RATE_LIMIT = 4.0
NODE_RATE_LIMIT = 10.0


def parse_utc_timestamp(value: TimestampLike | None, name: str = "as_of") -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be in UTC."""
    try:
        timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    except ValueError:
        timestamp = None
    if not isinstance(timestamp, datetime):
        raise SettingError(
            f"{name} must be a moment such as 2025-06-30T12:00:00, not {value!r}"
        )
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_date(value: DateLike | None, name: str) -> date:
    """Convert a date or ISO string to a date."""
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise SettingError(
            f"{name} must be a date such as 2025-06-01, not {value!r}"
        ) from None


def require_int_at_least(value: int | None, minimum: int, name: str) -> int:
    """Validate that `value` is an integer of at least `minimum` and return it."""
    if not isinstance(value, int) or value < minimum:
        raise SettingError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
    return value


def parse_proportion(value: float | None, name: str) -> Fraction:
    """Convert a number in (0, 1] to an exact fraction using its decimal representation."""
    if not isinstance(value, int | float) or not 0 < value <= 1:
        raise SettingError(f"{name} must be above 0 and at most 1, not {value!r}")
    return Fraction(str(value))


@dataclass(frozen=True)
class Lookback:
    """A report's lookback window, which starts `days` before `as_of` and has no upper bound."""

    as_of: datetime
    days: int

    @classmethod
    def of(cls, as_of: TimestampLike = AS_OF, days: int = RECENT_DAYS) -> "Lookback":
        return cls(parse_utc_timestamp(as_of), require_int_at_least(days, 0, "days"))

    @property
    def start(self) -> datetime:
        return self.as_of - timedelta(days=self.days)
