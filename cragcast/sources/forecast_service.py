"""Hourly forecasts requested from a remote forecast service, from executors.

The planned coordinates are spread over ``partitions`` tasks with
``mapInPandas``; each task sends its requests one by one through a
*transport* - a picklable callable ``(url, params) -> (status, body)`` - so
tests and offline runs can inject their own.  The default transport is plain
HTTP from the standard library.

Each request is retried on 429, 5xx and connection errors, at most
``max_retries`` times, sleeping ``backoff * 2**(attempt-1)`` seconds between
attempts.  The cluster-wide request budget ``rate_per_second`` is divided
evenly among the tasks, and each task paces itself to its share.  Every
coordinate yields exactly one row, with ``status``, ``attempts`` and
``error``, so one bad coordinate never loses the others.

Requests are side effects: write the result once (as a table) and read it
back, rather than recomputing it in several actions; turn speculative
execution off for the fetch job.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.schemas import FORECAST_RESPONSES

# The fetch runs in Python workers on the executors; ship this module's code
# with each task so the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_URL = "https://api.open-meteo.com/v1/forecast"
HOURLY_VARIABLES = ("temperature_2m", "relative_humidity_2m", "precipitation")
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

Transport = Callable[[str, dict], tuple[int, str]]


def http_transport(url: str, params: dict, timeout_s: float = 30.0) -> tuple[int, str]:
    """GET ``url`` with ``params``; returns (status, body).  Status 0 means no answer."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as err:
        return 0, str(err)


def request_params(latitude: float, longitude: float) -> dict:
    return {"latitude": latitude, "longitude": longitude, "hourly": ",".join(HOURLY_VARIABLES),
            "timeformat": "unixtime"}


def parse_body(body: str) -> dict:
    """Fields of a forecast response body (hourly arrays over a unix-time axis)."""
    doc = json.loads(body)
    hourly = doc.get("hourly") or {}
    times = hourly.get("time") or []
    step = int(times[1] - times[0]) if len(times) > 1 else int(doc.get("interval_s", 3600))
    start = int(times[0]) if times else None
    return {
        "grid_latitude": doc.get("latitude"), "grid_longitude": doc.get("longitude"),
        "elevation_m": doc.get("elevation"),
        "time_start": start, "time_end": (start + step * len(times)) if times else start,
        "interval_s": step,
        **{name: [float("nan") if v is None else float(v) for v in (hourly.get(name) or [])]
           for name in HOURLY_VARIABLES},
    }


class Pacer:
    """Keeps one task's requests at or under ``rate`` per second."""

    def __init__(self, rate: float, clock=time.monotonic, sleep=time.sleep):
        self.interval = 1.0 / rate if rate > 0 else 0.0
        self.clock, self.sleep = clock, sleep
        self.next_at = None

    def wait(self) -> None:
        now = self.clock()
        if self.next_at is not None and now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def fetch_one(transport: Transport, url: str, latitude: float, longitude: float, pacer: Pacer,
              max_retries: int, backoff: float, sleep=time.sleep) -> dict:
    """One coordinate's response row, after retries."""
    attempts, status, body = 0, 0, ""
    while True:
        pacer.wait()
        attempts += 1
        status, body = transport(url, request_params(latitude, longitude))
        retryable = status == 0 or status in RETRY_STATUSES
        if not retryable or attempts > max_retries:
            break
        sleep(backoff * (2 ** (attempts - 1)))
    row = {"latitude": latitude, "longitude": longitude, "status": int(status), "attempts": attempts,
           "error": None}
    if status == 200:
        try:
            row.update(parse_body(body))
        except (ValueError, KeyError, TypeError, IndexError) as err:
            row.update({"status": 200, "error": f"unreadable body: {err}"})
    else:
        row["error"] = body or "no response"
    return row


def _fetch_partitions(transport: Transport, url: str, task_rate: float, max_retries: int, backoff: float):
    columns = FORECAST_RESPONSES.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = Pacer(task_rate)
        for batch in batches:
            rows = []
            for lat, lon in zip(batch["latitude"], batch["longitude"]):
                row = fetch_one(transport, url, float(lat), float(lon), pacer, max_retries, backoff)
                now = pd.Timestamp.now(tz="UTC")
                row["fetched_at"] = now
                row["stored_at"] = now
                rows.append(row)
            # Every field explicitly, None where a failed request has no value.
            yield pd.DataFrame([{c: row.get(c) for c in columns} for row in rows], columns=columns)
    return run


def fetch_forecasts(coordinates: DataFrame, transport: Transport = http_transport, url: str = DEFAULT_URL,
                    partitions: int = 8, rate_per_second: float = 6.0, max_retries: int = 5,
                    backoff: float = 0.2) -> DataFrame:
    """One response row per (latitude, longitude) of ``coordinates``.

    ``response_id`` is a hash of the coordinate and the fetch time.
    """
    task_rate = rate_per_second / max(1, partitions)
    pairs = coordinates.select("latitude", "longitude").repartition(partitions, "latitude", "longitude")
    schema = FORECAST_RESPONSES
    fetched = pairs.mapInPandas(_fetch_partitions(transport, url, task_rate, max_retries, backoff), schema)
    return fetched.withColumn(
        "response_id", F.abs(F.xxhash64("latitude", "longitude", F.unix_micros("fetched_at")))
    ).select(*schema.fieldNames())
