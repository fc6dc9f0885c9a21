"""Publication dates as crawlers write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.text import trim_ascii

_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_CLOCK = r"([0-9]{2}:[0-9]{2})"
#: 03.02.2026, 08:15 Uhr
_GERMAN = rf"^([0-9]{{2}})\.([0-9]{{2}})\.([0-9]{{4}}), {_CLOCK} Uhr\z"
#: 2026-02-03T08:15:00Z or with an offset such as +00:00
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
#: Tue, 03 Feb 2026 08:15:00 GMT
_MAIL = rf"^[A-Za-z]{{3}}, ([0-9]{{2}}) ({'|'.join(_MONTHS)}) ([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) GMT\z"
#: 1769632718.0
_EPOCH = r"^[0-9]{1,12}(?:\.[0-9]+)?\z"

_YEAR_10000 = 253_402_300_800


def published_at(date: Column) -> Column:
    """The instant that a date string names; null for dates that don't exist and for any other text.

    Every form is turned into an ISO time with its offset first, so neither the session's time zone
    nor its language matters.
    """
    text = trim_ascii(date)
    month = F.regexp_extract(text, _MAIL, 2)
    number = F.lpad(F.array_position(F.array(*map(F.lit, _MONTHS)), month).cast("string"), 2, "0")
    iso = (
        F.when(text.rlike(_GERMAN), F.regexp_replace(text, _GERMAN, "$3-$2-$1T$4:00Z"))
        .when(text.rlike(_ISO), text)
        .when(text.rlike(_MAIL), F.concat(F.regexp_extract(text, _MAIL, 3), F.lit("-"), number, F.lit("-"), F.regexp_replace(text, _MAIL, "$1T$4Z")))
    )
    seconds = F.when(text.rlike(_EPOCH), text).try_cast("decimal(18,6)")
    micros = F.when(seconds < _YEAR_10000, seconds * 1_000_000).cast("long")
    return F.coalesce(F.when(~iso.startswith("0000"), iso).try_cast("timestamp"), F.timestamp_micros(micros))
