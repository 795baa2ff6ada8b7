"""Fetching weather documents for every location, in parallel, within a call budget.

The location list is spread over ``partitions`` tasks with ``mapInPandas``;
each task calls the weather service for its locations through a
*transport* (any picklable callable ``transport(kind, location_id,
latitude, longitude, timeout) -> (http_status, body)`` that raises
``TimeoutError`` on a timeout), retries failed calls, and keeps to its
share of the per-minute call budget.  A location whose calls all time out
is skipped with status ``timeout``; other failures are reported with status
``error`` rather than failing the whole load, so one bad location never
stops the others.  Spark may re-run a task, so fetched documents should be
landed (written) once and parsed from the landed copy.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = (
    "location_id bigint, payload string, ingestion_datetime timestamp_ntz, status string, attempts int, error string"
)


class HttpTransport:
    """Calls a weather service over HTTPS: ``<base_url>/<path>?lat=..&lon=..&appid=..&units=imperial``.

    ``paths`` maps the document kind (``current``, ``forecast``) to the
    endpoint path under ``base_url``.
    """

    def __init__(self, base_url: str, api_key: str, paths: dict[str, str], units: str = "imperial"):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.paths = dict(paths)
        self.units = units

    def __call__(self, kind, location_id, latitude, longitude, timeout):
        query = urllib.parse.urlencode(
            {"lat": latitude, "lon": longitude, "appid": self.api_key, "units": self.units}
        )
        url = f"{self.base_url}/{self.paths[kind].lstrip('/')}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (TimeoutError, urllib.error.URLError) as e:
            if isinstance(e, TimeoutError) or isinstance(getattr(e, "reason", None), TimeoutError):
                raise TimeoutError(str(e)) from e
            raise


def _reject_constant(name: str):
    """Strict JSON has no NaN or Infinity; a body holding them is not a valid document."""
    raise ValueError(f"non-standard JSON constant {name}")


class _Budget:
    """At most ``calls`` calls in any ``period`` seconds, within one task."""

    def __init__(self, calls: int, period: float, sleep: Callable[[float], None], clock: Callable[[], float]):
        self.calls = max(1, calls)
        self.period = period
        self.sleep = sleep
        self.clock = clock
        self.recent: deque[float] = deque()

    def wait(self) -> None:
        now = self.clock()
        while self.recent and now - self.recent[0] >= self.period:
            self.recent.popleft()
        if len(self.recent) >= self.calls:
            self.sleep(self.period - (now - self.recent[0]))
            self.recent.popleft()
        self.recent.append(self.clock())


def fetch_documents(
    locations: DataFrame,
    transport,
    kind: str,
    partitions: int = 8,
    calls_per_minute: int = 60,
    attempts: int = 5,
    retry_wait: float = 60.0,
    timeout: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One row per location: the fetched document (or none), fetch time, status and attempts.

    ``status`` is ``ok`` (HTTP 200 with a JSON body), ``timeout`` (every
    attempt timed out; the location is skipped) or ``error``.  The call
    budget is split evenly over the ``partitions`` tasks, of which there are
    no more than calls.
    """
    partitions = max(1, min(partitions, calls_per_minute))
    share = max(1, calls_per_minute // partitions)

    def fetch_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        budget = _Budget(share, 60.0, sleep, time.monotonic)
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                payload, status, error, tries = None, "error", None, 0
                for tries in range(1, attempts + 1):
                    budget.wait()
                    try:
                        code, body = transport(kind, int(row.location_id), row.latitude, row.longitude, timeout)
                    except TimeoutError as e:
                        status, error = "timeout", str(e) or "timeout"
                    except Exception as e:
                        status, error = "error", f"{type(e).__name__}: {e}"
                    else:
                        if code == 200:
                            try:
                                json.loads(body, parse_constant=_reject_constant)
                                payload, status, error = body, "ok", None
                                break
                            except ValueError as e:
                                status, error = "error", f"invalid JSON: {e}"
                        else:
                            status, error = "error", f"HTTP {code}"
                    if tries < attempts:
                        sleep(retry_wait)
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((int(row.location_id), payload, stamp, status, tries, error))
            yield pd.DataFrame(
                out, columns=["location_id", "payload", "ingestion_datetime", "status", "attempts", "error"]
            )

    spread = locations.select(F.col("location_id").cast("bigint"), "latitude", "longitude").repartition(partitions)
    return spread.mapInPandas(fetch_partition, FETCHED_SCHEMA)


def landed(fetched: DataFrame) -> DataFrame:
    """The fetched documents to land: successful fetches only, in the landing schema."""
    return fetched.where(F.col("status") == "ok").select("location_id", "payload", "ingestion_datetime")
