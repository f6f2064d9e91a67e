"""Column expressions for the raw order tables.

Every rule that turns a raw value into a clean one lives here once, so the
batch models, the incremental and streaming jobs and the quality checks all
read a value the same way. All expressions are built-in Spark functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import MONEY

# Event time formats accepted in the change log, tried in this order:
# year-month-day hour:minute:second, then month/day/year hour:minute.
# Numbers may be padded or not; nothing may surround the text once outer
# spaces are removed.
YEAR_FIRST = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)\z"
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"

# Order statuses the source system is known to send, after normalising.
KNOWN_STATUSES = ("pending", "completed", "refunded", "voided")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c: str | Column) -> Column:
    """Lower case with outer spaces removed; NULL stays NULL."""
    return F.trim(F.lower(_col(c)))


def resolved_status(op: str | Column, status: str | Column) -> Column:
    """A delete always resolves to 'deleted', whatever stale status it carries."""
    return F.when(_col(op) == "d", F.lit("deleted")).otherwise(normalize_status(status))


def _parts(text: Column) -> list[Column]:
    """The numbers of a date-time text, split once on its separators."""
    pieces = F.split(text, "[-/: ]")
    return [pieces[i].cast("int") for i in range(6)]


def _year_first(text: Column) -> Column:
    p = _parts(text)
    return F.when(text.rlike(YEAR_FIRST), F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], p[5]))


def _month_first(text: Column) -> Column:
    p = _parts(text)
    return F.when(text.rlike(MONTH_FIRST), F.try_make_timestamp_ntz(p[2], p[0], p[1], p[3], p[4], F.lit(0)))


def parse_event_time(c: str | Column) -> Column:
    """Parse raw event text into a zone-less timestamp.

    Outer spaces are removed, then the year-first and the month-first formats
    are tried in turn. Other text, impossible dates (02/30/2024) and NULL give
    NULL. The result is built from its fields, so it never depends on the
    session time zone and never shifts in a daylight-saving gap.
    """
    text = F.trim(_col(c))
    return F.coalesce(_year_first(text), _month_first(text))


def event_time_format(c: str | Column) -> Column:
    """Name of the first format the event text parses under, or null/unparseable."""
    text = F.trim(_col(c))
    return (
        F.when(_year_first(text).isNotNull(), F.lit("year_first"))
        .when(_month_first(text).isNotNull(), F.lit("month_first"))
        .when(_col(c).isNull(), F.lit("null"))
        .otherwise(F.lit("unparseable"))
    )


def clean_price(c: str | Column) -> Column:
    """Remove every '$' and read the rest as money; other junk gives NULL."""
    return F.replace(_col(c), F.lit("$"), F.lit("")).try_cast(MONEY)


def clean_discount(c: str | Column) -> Column:
    """A missing discount is no discount."""
    return F.coalesce(_col(c), F.lit(0).cast(MONEY))
