"""Cleaning and labelling of the raw page-view log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlight.functions import weblog as W

# Landing-service labels: hosts that map straight to a label (two hosts share 'www').
SERVICE_HOSTS = (
    ("www.hanul.example", "www"),
    ("m.hanul.example", "www"),
    ("news.hanul.example", "news"),
    ("shop.hanul.example", "shop"),
    ("search.hanul.example", "search"),
)
# A host that counts as its own service only when the path's first segment is 'm'.
SERVICE_PATH_RULES = (("hub.hanul.example", "m", "hub"),)
SERVICE_DEFAULT = "others"

# The two main hosts on which campaign landings are measured.
MAIN_HOSTS = ("www.hanul.example", "m.hanul.example")

UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign")


@dataclass(frozen=True)
class Site:
    """Whose traffic is reported: fill this in to run the traffic and campaign jobs for another site.

    ``service_hosts`` maps hosts to service labels and ``path_rules`` hosts with a first path
    segment; other views get ``default_service``.  Campaigns land on ``main_hosts``.
    """

    service_hosts: tuple[tuple[str, str], ...] = SERVICE_HOSTS
    path_rules: tuple[tuple[str, str, str], ...] = SERVICE_PATH_RULES
    default_service: str = SERVICE_DEFAULT
    main_hosts: tuple[str, ...] = MAIN_HOSTS
    device_rules: tuple[tuple[str, tuple[str, ...]], ...] = W.DEVICE_RULES


SITE = Site()


def page_view_fields(
    views: DataFrame, keep: Sequence[str] = ("log_id", "dt", "user_id"), device_rules=W.DEVICE_RULES
) -> DataFrame:
    """Parse each raw view into host, path, UTM tags, event time, device class and refresh flag.

    One output row per input row.  ``keep`` lists the raw columns carried
    along (by default the key columns); the URL is parsed once and reused.
    """
    url = F.col("url")
    host = W.url_host(url)
    d = views.select(
        *keep,
        host.alias("host"),
        W.url_path(url).alias("path"),
        W.url_query(url).alias("_query"),
        W.event_time("dt", "access_time").alias("event_ts"),
        W.device_class("user_agent", device_rules).alias("device"),
        W.is_refresh("raw_json").alias("is_refresh"),
    )
    for key in UTM_KEYS:
        d = d.withColumn(key, W.query_param("_query", key))
    return d.drop("_query")


def service_label(
    host: Column | str = "host",
    path: Column | str = "path",
    hosts=SERVICE_HOSTS,
    path_rules=SERVICE_PATH_RULES,
    default: str = SERVICE_DEFAULT,
) -> Column:
    """First matching rule wins: exact host labels, then host-and-first-path-segment rules."""
    host = F.col(host) if isinstance(host, str) else host
    path = F.col(path) if isinstance(path, str) else path
    expr = F.when(F.lit(False), default)
    for h, label in hosts:
        expr = expr.when(host == h, label)
    first_segment = F.get(F.split(path, "/"), 1)
    for h, segment, label in path_rules:
        cond = (host == h) & (first_segment == segment)
        expr = expr.when(cond, label)
    return F.coalesce(expr.otherwise(default), F.lit(default))


def keep_traffic(fields: DataFrame) -> DataFrame:
    """Views that count as site traffic.

    Needs ``user_id``, ``access_host``, ``host``, ``event_ts`` and
    ``is_refresh``: drops anonymous views, empty or missing access hosts,
    unparsable or internal hosts, reloads and views without a valid time.
    Replayed deliveries are kept, as the log counts them.
    """
    return fields.where(
        F.col("user_id").isNotNull()
        & F.col("access_host").isNotNull()
        & (F.col("access_host") != "")
        & F.col("event_ts").isNotNull()
        & ~F.col("is_refresh")
        & ~W.is_internal_host("host")  # NULL, and so dropped, without a host
    )


def traffic_views(views: DataFrame, extra: Sequence[str] = (), site: Site = SITE) -> DataFrame:
    """Kept views with their service label and device: the input of every session job."""
    fields = page_view_fields(views, keep=("log_id", "dt", "user_id", "access_host", "url", *extra), device_rules=site.device_rules)
    return keep_traffic(fields).withColumn(
        "service", service_label(hosts=site.service_hosts, path_rules=site.path_rules, default=site.default_service)
    )


def is_main_host(host: Column | str = "host", hosts=MAIN_HOSTS) -> Column:
    host = F.col(host) if isinstance(host, str) else host
    return host.isin(*hosts)
