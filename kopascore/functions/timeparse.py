"""Wall-clock event times.

Feeds carry event time as text in a fixed layout.  The text is read as
written: no session time zone is applied, so hour and day parts equal the
digits of the text.  Text that does not fit the layout, or names an
impossible date, gives NULL rather than failing the job; callers that need to
report such rows compare the parsed value with the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text layouts of the two feeds: ISO with a 'T' separator and a 'Z' suffix,
# and the older space-separated layout without a zone suffix.
ISO_Z = "iso_z"
PLAIN = "plain"
_LAYOUTS = {
    ISO_Z: r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$",
    PLAIN: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
}

DAY = "DAY"


def parse_wall_clock(text: Column, layout: str = ISO_Z) -> Column:
    """Parse ``YYYY-MM-DD?HH:MM:SS`` text into ``timestamp_ntz``."""
    pattern = _LAYOUTS[layout]

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(pattern), ts)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff(DAY, start, end)


def plus_one_day(ts: Column) -> Column:
    return F.timestamp_add(DAY, F.lit(1), ts)
