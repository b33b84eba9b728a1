"""Free-text columns turned into typed values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes played: 'M' or 'M:S', digits only.
CLOCK_PATTERN = r"^(\d+)(:(\d+))?$"

# Status markers of box score comments, by output flag.
ABSENCE_MARKERS = {
    "dim_did_not_play": "DNP",
    "dim_did_not_dress": "DND",
    "dim_not_with_team": "NWT",
}


def clock_minutes(text: Column | str) -> Column:
    """``'12:30'`` -> 12.5, ``'7'`` -> 7.0; NULL, empty or other text -> NULL."""
    c = F.col(text) if isinstance(text, str) else text
    minutes = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("double")
    seconds = F.regexp_extract(c, CLOCK_PATTERN, 3)
    seconds = F.when(seconds == "", F.lit(0.0)).otherwise(seconds.try_cast("double"))
    return F.when(c.rlike(CLOCK_PATTERN), minutes + seconds / 60.0)


def contains_marker(text: Column | str, marker: str) -> Column:
    """True when ``marker`` occurs anywhere in ``text`` (case-sensitive).

    Never NULL: a NULL text has no marker.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.contains(marker), F.lit(False))


def marker_flags(
    text: Column | str, markers: Mapping[str, str] = ABSENCE_MARKERS
) -> list[Column]:
    """One boolean column per ``{output_name: marker}``."""
    return [contains_marker(text, m).alias(name) for name, m in markers.items()]


def has_any_marker(text: Column | str, markers: Mapping[str, str] = ABSENCE_MARKERS) -> Column:
    out = F.lit(False)
    for m in markers.values():
        out = out | contains_marker(text, m)
    return out
