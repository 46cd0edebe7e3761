"""Column expressions for message-queue payloads.

Two topics are read: tab-separated page views and comma-separated shop
activity lines written by the event producer.  Payloads arrive as UTF-8
bytes; nothing here is quoted or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .split import field_count, split_fields

# Shop-activity line fields, in producer order.
COMMERCE_FIELDS = ["event_ts", "referrer", "action", "visitor", "page", "product"]

# Actions counted separately by the activity reports.
SALE, ADD_TO_CART, PAGE_VIEW = "sale", "add_to_cart", "page_view"


def decode(value: Column) -> Column:
    """Message bytes as text (UTF-8), unchanged; null stays null."""
    return value.cast("string")


# --- page views -----------------------------------------------------------------


def page_view_fields(line: Column) -> Column:
    return split_fields(line, "\t")


def page_view_field_count(line: Column) -> Column:
    return field_count(line, "\t")


# --- shop activity ----------------------------------------------------------------


def commerce_fields(line: Column) -> Column:
    return split_fields(line, ",")


def commerce_field_count(line: Column) -> Column:
    return field_count(line, ",")


def strip_one_newline(text: Column) -> Column:
    """Remove one trailing line feed, as left by the producer's line ending."""
    return F.regexp_replace(text, "\\n\\z", "")


def commerce_columns(fields: Column) -> list[Column]:
    """The six named text columns of a six-field shop line."""
    cols = [F.get(fields, i).alias(name) for i, name in enumerate(COMMERCE_FIELDS)]
    cols[5] = strip_one_newline(F.get(fields, 5)).alias("product")
    return cols


def action_counts() -> list[Column]:
    """Aggregate columns: sales, cart adds, page views and all events."""
    action = F.col("action")
    return [
        F.count_if(action == SALE).alias("sales"),
        F.count_if(action == ADD_TO_CART).alias("cart_adds"),
        F.count_if(action == PAGE_VIEW).alias("page_views"),
        F.count(F.lit(1)).alias("events"),
    ]


# --- producer timestamps --------------------------------------------------------

# The producer writes yyyy-MM-dd hh:mm:ss.S: a 12-hour clock with no AM/PM marker
# and the milliseconds unpadded ('.5' is 5 ms).
PRODUCER_TIME_PATTERN = r"\A(\d{4}-\d{2}-\d{2}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d)\.(\d{1,3})\z"

_HALF_DAY_MICROS = 12 * 3600 * 1_000_000


def producer_time(event_ts: Column, reference: Column) -> Column:
    """Recover a producer timestamp, choosing morning or afternoon.

    Reading A takes hour 12 as 0 and other hours as written; reading B is A plus
    12 hours.  The reading nearer to ``reference`` (the broker time) wins, A on a
    tie.  Null when ``event_ts`` lacks the form or names no real date.
    """
    pat = PRODUCER_TIME_PATTERN
    shaped = event_ts.rlike(pat)
    # Calendar date (validated, time-zone free) plus the clock, read as UTC.
    day = F.unix_date(F.try_to_date(F.regexp_extract(event_ts, pat, 1), "yyyy-MM-dd"))
    hour = F.regexp_extract(event_ts, pat, 2).cast("bigint") % 12
    minute = F.regexp_extract(event_ts, pat, 3).cast("bigint")
    second = F.regexp_extract(event_ts, pat, 4).cast("bigint")
    millis = F.regexp_extract(event_ts, pat, 5).cast("bigint")
    seconds_of_day = hour * 3600 + minute * 60 + second
    a = (day.cast("bigint") * 86400 + seconds_of_day) * 1_000_000 + millis * 1000
    b = a + F.lit(_HALF_DAY_MICROS)
    ref = F.unix_micros(reference)
    chosen = F.when(F.abs(b - ref) < F.abs(a - ref), b).otherwise(a)
    return F.when(shaped & day.isNotNull(), F.timestamp_micros(chosen))


def producer_time_text(time: Column) -> Column:
    """A time as the producer writes it, in UTC: the reverse of :func:`producer_time`."""
    millis = F.unix_millis(time)
    day_millis = F.pmod(millis, F.lit(86_400_000))
    day = F.date_from_unix_date(((millis - day_millis) / 86_400_000).cast("int"))
    second = F.floor(day_millis / 1000)
    hour = F.pmod(F.floor(second / 3600) + 11, F.lit(12)) + 1
    return F.format_string(
        "%s %02d:%02d:%02d.%d", day.cast("string"), hour, F.pmod(F.floor(second / 60), F.lit(60)), second % 60, day_millis % 1000
    )
