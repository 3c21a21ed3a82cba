"""SQL expressions for parsing the ``yyyyMMddHHmmss`` call start times recorded by operators."""

from __future__ import annotations

from typing import NamedTuple

# A record is late if it is loaded more than this many hours after its call.
LATE_THRESHOLD_HOURS = 48


class TimeOfDayRange(NamedTuple):
    """A half-open time-of-day range ``[start, end)`` in HHMM integers, which may span midnight."""

    start: int
    end: int

    def holds(self, hhmm: str = "call_time_hhmm") -> str:
        """Return a SQL predicate testing whether an HHMM column is in the range; null for a null time."""
        return f"({hhmm} >= {self.start} {'OR' if self.start > self.end else 'AND'} {hhmm} < {self.end})"


# The hours in which people are assumed to be at home: 21:00 to 05:00.
NIGHT_HOURS = TimeOfDayRange(2100, 500)


def parse_date_int(call_time: str) -> str:
    """Parse the date part as a yyyyMMdd integer; null unless it is all digits."""
    return _parse_digits(f"substring({call_time}, 1, 8)")


def parse_hhmm_int(call_time: str) -> str:
    """Parse the hour and minute as an HHMM integer; null unless they are all digits."""
    return _parse_digits(f"substring({call_time}, 9, 4)")


def parse_call_timestamp(call_time: str) -> str:
    """Parse the local timestamp; null unless the string is 14 digits that form a valid date and time."""
    field_spans = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    year, month, day, hour, minute, second = (
        f"substring({call_time}, {start}, {width})" for start, width in field_spans
    )
    iso_string = f"concat({year}, '-', {month}, '-', {day}, ' ', {hour}, ':', {minute}, ':', {second})"
    return f"CASE WHEN length({call_time}) = 14 AND {_is_all_digits(call_time)} THEN try_cast({iso_string} AS TIMESTAMP_NTZ) END"


def is_late(started_at: str, loaded_at: str, hours: int = LATE_THRESHOLD_HOURS) -> str:
    """Check whether a record was loaded more than ``hours`` after its call started."""
    return f"({loaded_at} > {started_at} + INTERVAL {hours} HOURS)"


def _parse_digits(text: str) -> str:
    return f"CASE WHEN {text} != '' AND {_is_all_digits(text)} THEN int({text}) END"


def _is_all_digits(text: str) -> str:
    """Check for digits only, as a cast accepts signs and spaces. Runs per record, and btrim is faster than a regex."""
    return f"btrim({text}, '0123456789') = ''"
