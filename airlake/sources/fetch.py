"""Calling the provider's history service from the executors.

The request plan is a DataFrame; `mapInPandas` sends each task's requests
from its Python worker and returns one row per request with the HTTP
status and body, so no response passes through the Spark driver.  The API
key is read inside the executor by the transport and never appears in a
column, a plan or a log line.  Spark may retry a task, so requests must be
safe to repeat (history reads are); store the responses once and derive
everything else from the stored copy.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (location, latitude, longitude, window_start, window_end) -> (http_status, body);
# a status of None means no answer (timeout or connection failure).
Transport = Callable[[str, float, float, int, int], tuple]

# Requests (location, latitude, longitude, window_start, window_end) -> answers, in the
# columns of FETCHED_SCHEMA, one for each request.
Provider = Callable[[DataFrame], DataFrame]

FETCHED_SCHEMA = (
    "location string, window_start bigint, window_end bigint, "
    "requested_at timestamp, http_status int, body string"
)


def http_transport(url_template: str, key_env: str = "AIRLAKE_PROVIDER_KEY", timeout: float = 30.0) -> Callable[[], Transport]:
    """A transport factory for an HTTPS history endpoint.

    `url_template` is formatted with lat, lon, start, end and key; the key is
    taken from the environment variable `key_env` on the executor."""

    def make() -> Transport:
        key = os.environ.get(key_env, "")

        def call(location, lat, lon, start, end):
            url = url_template.format(
                lat=lat, lon=lon, start=start, end=end, key=urllib.parse.quote(key)
            )
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")
            except (urllib.error.URLError, TimeoutError, OSError):
                return None, None

        return call

    return make


def request_targets(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """The request plan with each site's catalog coordinates."""
    coords = catalog.select("location", "latitude", "longitude")
    return plan.join(coords, "location", "left")


def history_fetch(targets: DataFrame, transport_factory: Callable[[], Transport], tasks: int | None = None) -> DataFrame:
    """Sends every planned request from the executors and keeps status and body.

    A site without coordinates can't be asked for and gets no answer.  Each
    action on the result sends the requests again, so store it first.

    `tasks` bounds the number of concurrent fetch tasks (and so the request
    rate against the provider); by default the plan's own partitioning is used."""
    if tasks:
        targets = targets.repartition(tasks)
    # Ship this module and the transport's by value, so executors need not
    # have either installed.
    for module in {__name__, getattr(transport_factory, "__module__", None)}:
        if module and module != "__main__" and module in sys.modules:
            cloudpickle.register_pickle_by_value(sys.modules[module])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = transport_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                placed = pd.notna(r.latitude) and pd.notna(r.longitude)
                status, body = call(r.location, r.latitude, r.longitude, int(r.window_start), int(r.window_end)) if placed else (None, None)
                out.append((r.location, int(r.window_start), int(r.window_end),
                            dt.datetime.now(dt.timezone.utc), status, body))
            frame = pd.DataFrame(out, columns=["location", "window_start", "window_end", "requested_at", "http_status", "body"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    cols = targets.select("location", "latitude", "longitude", "window_start", "window_end")
    fetched = cols.mapInPandas(fetch, FETCHED_SCHEMA)
    return fetched.withColumn("request_id", F.monotonically_increasing_id())


def http_provider(url_template: str, tasks: int | None = None, **options) -> Provider:
    """The history service behind an HTTPS endpoint; `options` go to http_transport()."""
    return lambda requests: history_fetch(requests, http_transport(url_template, **options), tasks)
