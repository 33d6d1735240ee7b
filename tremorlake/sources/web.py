"""Client for an FDSN event service that supports event counts and GeoJSON responses."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.sources.landing import LandingZone
from tremorlake.sources.responses import land_usable_responses
from tremorlake.sources.service import SERVICE_ROW_LIMIT
from tremorlake.storage.scratch import materialize

# HTTP status and body; both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

_TIMEOUT_SECONDS = 120
_MILLISECOND = timedelta(milliseconds=1)
# The service's two endpoints. Some services return HTTP 204 for an empty window, which is mapped to these bodies.
_COUNT, _QUERY = "count?", "query?format=geojson&"
_EMPTY_RESPONSE_BODIES = {_COUNT: "0", _QUERY: '{"features": []}'}


class ServiceError(RuntimeError):
    """Raised when the service returns no usable response for one or more windows."""


def http_get(url: str) -> HttpResponse:
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class WebService:
    """A `Service` backed by the `<url>/count` and `<url>/query` endpoints.

    Requests run on the executors, at most `connections` at a time. Pass a custom `get` function
    to add authentication or rate limiting.
    """

    spark: SparkSession
    url: str
    connections: int = 4
    retries: int = 1
    get: Callable[[str], HttpResponse] = http_get
    row_limit: int = SERVICE_ROW_LIMIT

    def within(self, start: date, end: date) -> WebService:
        return self

    def count(self, windows: DataFrame) -> DataFrame:
        n_events = F.when(
            F.col("http_status") == 200, F.col("body").try_cast("long")
        ).alias("n_events")
        event_counts = materialize(
            self._ask(windows, _COUNT).select(*windows.columns, n_events)
        )
        if n_failed := event_counts.filter("n_events is null").count():
            raise ServiceError(f"the service did not count {n_failed} of the windows")
        return event_counts

    def land(self, zone: LandingZone, windows: DataFrame) -> None:
        """Land the fully downloaded windows, then raise ServiceError if any are incomplete.

        A window over the row limit is bisected until each subrange fits; all subranges land in the same file.

        Raising prevents a load from advancing past a missing window, which catch-up runs would
        never revisit. The next run requests only the windows that are still missing.
        """
        line_counts = land_usable_responses(
            zone, self._ask(windows, _QUERY), all_needed=True
        )
        if n_failed := line_counts.filter("n_lines is null").count():
            raise ServiceError(
                f"the service did not deliver {n_failed} of the windows; run the job again"
            )

    def _ask(self, windows: DataFrame, endpoint: str) -> DataFrame:
        """Fetch each window, adding `http_status` and `body` per response. Each task buffers one response at a time."""
        get = self.get
        retries = self.retries
        url = self.url.rstrip("/")
        row_limit = self.row_limit

        def fetch_with_retries(endpoint: str, *bounds: datetime) -> HttpResponse:
            start, end = (
                bound.isoformat().removesuffix("T00:00:00") for bound in bounds
            )
            for _ in range(1 + retries):
                status, body = get(f"{url}/{endpoint}starttime={start}&endtime={end}")
                if status in (200, 204):
                    break
            return (
                (200, _EMPTY_RESPONSE_BODIES[endpoint])
                if status == 204
                else (status, body)
            )

        def fetch_window(
            start: datetime, end: datetime, n_events: int
        ) -> Iterator[HttpResponse]:
            if n_events <= row_limit or end - start <= _MILLISECOND:
                yield fetch_with_retries(endpoint, start, end)
                return
            # Event times are whole milliseconds, so splitting at a half millisecond neither drops nor
            # duplicates events, whether the service's bounds are inclusive or exclusive.
            midpoint = start + (end - start) / 2
            midpoint = midpoint.replace(
                microsecond=midpoint.microsecond // 1000 * 1000 + 500
            )
            for half in ((start, midpoint), (midpoint, end)):
                status, count = fetch_with_retries(_COUNT, *half)
                yield from (
                    fetch_window(*half, int(count))
                    if status == 200 and count.strip().isdecimal()
                    else [(None, None)]
                )

        def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, window in enumerate(batch.to_pylist()):
                    start, end = (
                        datetime.fromisoformat(window[name])
                        for name in ("start_date", "end_date")
                    )
                    for status, body in fetch_window(
                        start, end, window["n_events"] if endpoint == _QUERY else 0
                    ):
                        row = batch.take([index]).append_column(
                            "http_status", pa.array([status], pa.int32())
                        )
                        yield row.append_column("body", pa.array([body], pa.string()))

        requests = windows.selectExpr(
            "*", "string(window_start) as start_date", "string(window_end) as end_date"
        )
        schema = (
            StructType(list(requests.schema))
            .add("http_status", "integer")
            .add("body", "string")
        )
        return requests.repartition(self.connections).mapInArrow(download, schema)
