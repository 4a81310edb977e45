"""The client of the paged alert service. Requests go in as a DataFrame, and log rows come out."""

from __future__ import annotations

import itertools
import sys
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.model import RESPONSE_LOG

# The client travels with its tasks and uses no other object of this package, so the executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_LOG_SCHEMA = RESPONSE_LOG.schema

# The HTTP status, None on a timeout or a broken connection, and the body.
ServiceResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class AlertService:
    """Where the service is and how hard it may be pushed.

    ``requests_per_second`` is the budget of all ``workers`` together, retries included; None lifts it.
    ``headers`` is the place for an access token. Subclass and override ``send`` for another transport.
    """

    base_url: str
    status: str = "open"
    requests_per_second: float | None = 5.0
    workers: int = 4
    timeout_seconds: float = 10.0
    backoff_seconds: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Override this to add the columns that ``send`` needs from another table.

        A crawl calls it before it splits its requests into commits, so that table is not read again for each.
        """
        return requests

    def fetch(self, requests: DataFrame, first_response_id: int) -> DataFrame:
        """One response-log row per attempt. Every action on the result asks again, so write it once.

        A request has sweep_id, attempts_left, and either an alert_id or a page_offset with a page_size.
        """
        schema = StructType.fromDDL(_LOG_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            worker = TaskContext.get().partitionId()
            ids = itertools.count(first_response_id + worker, self.workers)
            turns = self._turns(worker)
            for batch in batches:
                rows = [
                    {**request, "response_id": next(ids), **response}
                    for request in batch.to_pylist()
                    for response in self._attempts(request, turns)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        subject = [
            name
            for name in ("sweep_id", "page_offset", "alert_id")
            if name in requests.columns
        ]
        return requests.repartition(self.workers, *subject).mapInArrow(work, schema)

    def url(self, request: Mapping[str, Any]) -> str:
        alerts = f"{self.base_url.rstrip('/')}/compliance_alerts"
        if request.get("alert_id") is not None:
            return f"{alerts}/{quote(request['alert_id'], safe='')}"
        page = {
            "status": self.status,
            "limit": request["page_size"],
            "offset": request["page_offset"],
        }
        return f"{alerts}?{urlencode(page)}"

    def send(self, request: Mapping[str, Any], attempt: int) -> ServiceResponse:
        """Make one call. ``attempt`` counts the earlier calls for this request in this fetch."""
        try:
            try:
                response = urlopen(
                    Request(self.url(request), headers=dict(self.headers)),
                    timeout=self.timeout_seconds,
                )
            except HTTPError as refusal:
                response = refusal
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    def _attempts(
        self, request: Mapping[str, Any], turns: Iterator[None]
    ) -> Iterator[dict[str, Any]]:
        is_detail = request.get("alert_id") is not None
        for attempt in range(request["attempts_left"]):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            next(turns)
            status, body = self.send(request, attempt)
            yield {"fetched_at": datetime.now(UTC), "http_status": status, "body": body}
            if status == HTTPStatus.OK or (
                is_detail and status == HTTPStatus.NOT_FOUND
            ):
                return

    def _turns(self, worker: int) -> Iterator[None]:
        """Yields whenever this worker may call again. Workers start in turn, so there is no opening burst."""
        gap = 1 / self.requests_per_second if self.requests_per_second else 0
        due = time.monotonic() + gap * (worker + 1)
        while True:
            if (wait := due - time.monotonic()) > 0:
                time.sleep(wait)
            due = time.monotonic() + gap * self.workers
            yield
