"""Column expressions that parse the raw page-view log.

Everything here is a plain ``pyspark.sql.functions`` expression, so it is
evaluated inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL is parsed only when it starts with one of these schemes.
URL_SCHEME_RE = r"^https?://"
# Host: text after '//' up to the first '/', '?', '#' or ':'.
URL_HOST_RE = r"^https?://([^/?#:]*)"
# Path: from the first '/' after the host (and an optional port) up to '?' or '#'.
URL_PATH_RE = r"^https?://[^/?#:]*(?::[^/?#]*)?(/[^?#]*)?"
# Query: after the first '?' that precedes any '#', up to '#'.
URL_QUERY_RE = r"^[^?#]*\?([^#]*)"

# Internal hosts that never count as traffic (SQL LIKE patterns).
INTERNAL_HOST_PATTERNS = ("dev-%", "pip-%", "%preview%")

# Device classes from the user agent, tested in this order; each matches when
# the lower-cased user agent contains one of its keywords.
DEVICE_RULES = (
    ("bot", ("bot", "crawler", "spider", "python-requests")),
    ("tablet", ("ipad", "tablet", "tab-")),
    ("mobile", ("mobile", "iphone", "android")),
    ("desktop", ("windows", "macintosh", "x11")),
)
DEVICE_DEFAULT = "unknown"

# JSON path of the reload flag in the client properties.
REFRESH_JSON_PATH = "$.properties.refresh"

# Wall-clock HH:mm:ss with valid ranges.
CLOCK_RE = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
# Access-log stamp: [dd/Mon/yyyy:HH:mm:ss ...
STAMP_RE = r"^\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"

EPOCH = datetime.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Host of an http(s) URL exactly as sent (case and underscores kept, port cut); NULL otherwise."""
    url = _col(url)
    return F.when(url.rlike(URL_SCHEME_RE), F.regexp_extract(url, URL_HOST_RE, 1))


def url_path(url: Column | str) -> Column:
    """Path of an http(s) URL without query or fragment; '' if none, NULL for a non-URL."""
    url = _col(url)
    return F.when(url.rlike(URL_SCHEME_RE), F.regexp_extract(url, URL_PATH_RE, 1))


def url_query(url: Column | str) -> Column:
    """Raw query string of an http(s) URL ('' if none), NULL for a non-URL."""
    url = _col(url)
    return F.when(url.rlike(URL_SCHEME_RE), F.regexp_extract(url, URL_QUERY_RE, 1))


def query_param(query: Column | str, key: str) -> Column:
    """Raw, undecoded value of the first ``key=`` parameter; NULL if absent, '' if empty."""
    query = _col(query)
    present = f"(^|&){key}="
    return F.when(query.rlike(present), F.regexp_extract(query, f"(?:^|&){key}=([^&]*)", 1))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 of a TIMESTAMP_NTZ, without any time-zone shift."""
    return F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def stamp_clock(access_time: Column | str) -> Column:
    """Characters 6-13 after the stamp's last '/', the HH:mm:ss the log is keyed on."""
    return F.substring(F.substring_index(_col(access_time), "/", -1), 6, 8)


def event_time(dt: Column | str, access_time: Column | str) -> Column:
    """The partition day plus the stamp's clock; NULL when the clock is not a valid time.

    The stamp's own date and zone are ignored on purpose: the day is the
    partition day, so sessions end at the partition boundary.
    """
    clock = stamp_clock(access_time)
    seconds = (
        F.substring(clock, 1, 2).cast("int") * 3600
        + F.substring(clock, 4, 2).cast("int") * 60
        + F.substring(clock, 7, 2).cast("int")
    )
    return F.when(
        clock.rlike(CLOCK_RE),
        F.timestamp_add("SECOND", seconds, _col(dt).cast("timestamp_ntz")),
    )


def stamp_time(access_time: Column | str) -> Column:
    """The stamp's own date and time (zone ignored); NULL if it is not a valid stamp."""
    at = _col(access_time)
    # Every part of a valid stamp has its fixed place, so the pattern is searched only once.
    day = F.try_to_date(F.substring(at, 2, 11), "dd/MMM/yyyy")
    seconds = (
        F.substring(at, 14, 2).cast("int") * 3600
        + F.substring(at, 17, 2).cast("int") * 60
        + F.substring(at, 20, 2).cast("int")
    )
    return F.when(
        at.rlike(STAMP_RE) & day.isNotNull(),
        F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz")),
    )


def device_class(user_agent: Column | str, rules=DEVICE_RULES, default: str = DEVICE_DEFAULT) -> Column:
    """First device class whose keyword occurs in the lower-cased user agent."""
    ua = F.lower(_col(user_agent))
    expr = None
    for label, keywords in rules:
        cond = None
        for k in keywords:
            c = ua.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(default), F.lit(default))


def is_refresh(raw_json: Column | str, path: str = REFRESH_JSON_PATH) -> Column:
    """True when the JSON flag is ``true`` or ``"true"``; false for anything else or bad JSON.

    The JSON functions stop reading once they have a value, so text after the
    document would go unseen.  Inside an array and inside an object such text is
    an error, whichever brackets it holds.  A document without the flag's name, and
    without a backslash that could write it another way, is not parsed.
    """
    raw = _col(raw_json)
    named = raw.contains(path.rpartition(".")[2]) | raw.contains("\\")
    tail = path.removeprefix("$")
    in_array = F.get_json_object(F.concat(F.lit("["), raw, F.lit("]")), f"$[0]{tail}")
    in_object = F.get_json_object(F.concat(F.lit('{"d":'), raw, F.lit("}")), f"$.d{tail}")
    return F.coalesce(named & (in_array == "true") & (in_object == "true"), F.lit(False))


def is_internal_host(host: Column | str, patterns=INTERNAL_HOST_PATTERNS) -> Column:
    """Host matches one of the internal LIKE patterns (NULL for a NULL host).

    One search for all patterns, because the host is cut from the URL anew for each search.
    """
    wild = {"%": ".*", "_": "."}
    either = "|".join("".join(wild.get(c) or re.escape(c) for c in p) for p in patterns)
    return _col(host).rlike(rf"(?s)^(?:{either})\z")
