"""Mixed-format date text to a timestamp without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

# Accepted date layouts, tried in order; numeric forms are month first. Only text that
# matches the pattern beside a layout can have it: a failed attempt costs far more than a look.
DATE_FORMATS = {
    "yyyy-M-d": r"^[^Tt]*-[^Tt]*$",
    "yyyy-M-d'T'HH:mm:ss": r"-.*[Tt]",
    "MMM/d/yyyy": r"^[^0-9].*/",
    "M/d/yyyy": r"^[-+0-9].*/",
    "MMM d, yyyy": r"^[^0-9].*,",
    "MMMM d, yyyy": r"^[^0-9].*,",
}


def parse_date(raw: Column, formats: dict[str, str] = DATE_FORMATS) -> Column:
    """First format that parses the trimmed text; NULL when none does.

    The text is read as UTC and counted from a fixed day, so that the session's time
    zone, which may skip an hour, has no say.
    """
    t = F.concat(strip(raw), F.lit(" Z"))
    parsed = F.coalesce(*[F.when(t.rlike(f"(?s){shape}"), F.try_to_timestamp(t, F.lit(f"{fmt} X")))
                          for fmt, shape in formats.items()])
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(parsed))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("DAY", earlier, later)
