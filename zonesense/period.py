"""The date range that a run covers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise


@dataclass(frozen=True, order=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive), both formatted as ``yyyyMMdd``."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if _parse_day(self.start) >= _parse_day(self.end):
            raise ValueError(
                f"a period must start before it ends, got {self.start} to {self.end}"
            )

    @property
    def label(self) -> str:
        """The suffix of this period's output folders."""
        return f"{self.start}_{self.end}"

    def holds(self, column: str = "call_time") -> str:
        """Build a SQL range predicate for a ``yyyyMMddHHmmss`` column. Comparing raw strings allows file skipping."""
        return f"({column} >= '{self.start}000000' AND {column} < '{self.end}000000')"

    def holds_timestamp(self, timestamp_type: str, column: str = "call_time") -> str:
        """Build the equivalent of ``holds`` for a column of the given timestamp type."""
        lower, upper = (
            f"CAST('{_parse_day(day)}' AS {timestamp_type})"
            for day in (self.start, self.end)
        )
        return f"({column} >= {lower} AND {column} < {upper})"

    def may_hold_number(self, column: str = "call_time") -> str:
        """Build a pre-filter that keeps every integer, of any length, whose string form satisfies ``holds``."""
        lower, upper = (day.ljust(18, "0") for day in (self.start, self.end))
        ranges = (
            f"{column} >= {lower[:digits]}L AND {column} <= {upper[:digits]}L"
            for digits in range(1, 19)
        )
        return f"({' OR '.join(ranges)} OR {column} >= {10**18}L)"

    def halves(self) -> list[Period]:
        """Split this period in half; the first half gets the extra day if the length is odd."""
        return self.split(
            ((_parse_day(self.end) - _parse_day(self.start)).days + 1) // 2
        )

    def split(self, days: int) -> list[Period]:
        """Split this period into consecutive periods of ``days`` days; the last may be shorter."""
        if days < 1:
            raise ValueError(f"a period lasts at least one day, got {days}")
        start_date = _parse_day(self.start)
        end_date = _parse_day(self.end)
        starts = [
            f"{start_date + timedelta(offset):%Y%m%d}"
            for offset in range(0, (end_date - start_date).days, days)
        ]
        return [Period(start, end) for start, end in pairwise([*starts, self.end])]


def _parse_day(text: str) -> date:
    if not isinstance(text, str) or not re.fullmatch("[0-9]{8}", text):
        raise ValueError(f"expected a date written as yyyyMMdd, got {text!r}")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"{text} is not a calendar date") from error
