"""Column expressions for web-server access-log lines.

A line is valid when the *whole* line matches the nine-field access-log form
below.  Validity and the captured fields are built-in ``rlike`` /
``regexp_extract`` expressions (JVM regex, compiled once per task), so
parsing never leaves whole-stage codegen and Catalyst drops the extraction of
any field a query does not read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .split import split_fields

# The access-log line form: optional dotted-quad IP (octets not range-checked),
# client, user id, [date time], "request", 3-digit status, bytes, "referer", "agent".
ACCESS_LOG_PATTERN = (
    r'((\d{1,3}\.){3}\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"'
)

# Anchored at both ends of the input (``\z``, not ``$``, which would also accept
# a final line terminator), so a find() behaves like a whole-string match.
ANCHORED_PATTERN = r"\A(?:" + ACCESS_LOG_PATTERN + r")\z"

# Capture-group numbers of the nine fields in ACCESS_LOG_PATTERN.
FIELD_GROUPS = {
    "ip": 1,
    "client": 3,
    "uid": 4,
    "date_time": 5,
    "request": 6,
    "status": 7,
    "bytes": 8,
    "referer": 9,
    "agent": 10,
}

# Label given to the ip and url of lines that cannot be used.
INVALID = "InvalidLogFound"


def is_valid_line(value: Column) -> Column:
    return F.coalesce(value.rlike(ANCHORED_PATTERN), F.lit(False))


def field(value: Column, name: str, valid: Column | None = None) -> Column:
    """Captured field ``name``; null when the line does not match."""
    valid = is_valid_line(value) if valid is None else valid
    group = F.regexp_extract(value, ANCHORED_PATTERN, FIELD_GROUPS[name])
    if name == "ip":
        group = F.nullif(group, F.lit(""))
    return F.when(valid, group)


def url_of_request(request: Column) -> Column:
    """The second of exactly three space-separated request tokens, else the invalid label."""
    tokens = split_fields(request, " ")
    return F.when(F.size(tokens) == 3, F.get(tokens, 1)).otherwise(F.lit(INVALID))


def ip_or_label(value: Column, valid: Column | None = None) -> Column:
    """Client ip: the invalid label for unmatched lines, null when absent."""
    valid = is_valid_line(value) if valid is None else valid
    return F.when(valid, field(value, "ip", valid)).otherwise(F.lit(INVALID))


def url_or_label(value: Column, valid: Column | None = None) -> Column:
    """Requested url: the invalid label for unmatched lines and bad requests."""
    valid = is_valid_line(value) if valid is None else valid
    return F.when(valid, url_of_request(field(value, "request", valid))).otherwise(F.lit(INVALID))


def request_is_bad(value: Column, valid: Column | None = None) -> Column:
    """True for matched lines whose request is not exactly three tokens."""
    valid = is_valid_line(value) if valid is None else valid
    tokens = split_fields(field(value, "request", valid), " ")
    return valid & (F.size(tokens) != 3)


def request_time(date_time: Column) -> Column:
    """``[dd/MMM/yyyy:HH:mm:ss Z]`` as a UTC timestamp; null for any other form."""
    shaped = date_time.rlike(r"\A\[\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]\z")
    # Square brackets are optional-section markers in datetime patterns, so
    # they are cut off before parsing rather than quoted.
    inner = F.substring(date_time, 2, 26)
    return F.when(shaped, F.try_to_timestamp(inner, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
