"""Calls a web service from the executors, sending one request per DataFrame row."""

import math
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from time import sleep
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.session import HIGH_COMPRESSION_CODEC, checkpoint, generate_unique_suffix
from sunledger.settings import require_settings
from sunledger.sources.files import Folder

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
MAX_ATTEMPTS = 3

_CALL_COLUMNS = "attempt int, http_status int, payload string, fetch_id bigint, fetched_at timestamp, error string"
# A task buffers the responses to this many requests before yielding a batch.
_REQUESTS_PER_BATCH = 256
# Approximate upper bound on the requests that must be resent after a job failure.
REQUESTS_PER_COMMIT = 100_000


@dataclass(frozen=True)
class Response:
    """The result of one request attempt. Clients set ``fetch_id`` and ``fetched_at`` when they are known."""

    http_status: int | None = None
    payload: str | None = None
    fetch_id: int | None = None
    fetched_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    error: str | None = None


class Client(ABC):
    """Base class for service clients. Instances are pickled and sent to the executors."""

    token: str | None = None

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any extra columns that ``get`` needs."""
        return requests

    @abstractmethod
    def get(self, request: Mapping[str, Any], attempt: int) -> Response:
        """Send the request once. ``attempt`` is 1-based, and the query parameters are in ``request["params"]``."""


@dataclass(frozen=True)
class HttpClient(Client):
    """Sends GET requests to one URL, with a timeout and linear backoff between retries."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_s: float = 30.0
    pause_s: float = 2.0

    def __post_init__(self) -> None:
        require_settings(url=self.url)

    def get(self, request: Mapping[str, Any], attempt: int) -> Response:
        sleep(self.pause_s * (attempt - 1))
        http_request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(request['params'])}"
        )
        if self.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.token}"
            )
        try:
            response = urllib.request.urlopen(http_request, timeout=self.timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(response.status, response.read().decode("utf-8", "replace"))


class ReplayClient(Client):
    """Replays recorded responses instead of making network calls.

    ``recordings`` has one row per join key (the ``on`` columns), whose ``answers`` array holds the
    fields of a ``Response`` for each attempt, in order. A sort-merge join is used because responses
    compress so well that Spark's size estimate is too unreliable to choose a broadcast join.
    """

    def __init__(self, recordings: DataFrame, on: list[str], token: str | None = None):
        self.token = token
        self._recordings = recordings
        self._on = on

    def __getstate__(self) -> dict[str, Any]:
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(self._recordings.hint("merge"), self._on, "left")

    def get(self, request: Mapping[str, Any], attempt: int) -> Response:
        responses = request["answers"] or []
        return (
            Response(**responses[attempt - 1])
            if attempt <= len(responses)
            else Response(error="no recorded answer")
        )


def send_requests(
    requests: DataFrame, client: Client, tasks: int | None = None
) -> DataFrame:
    """Send the requests and return the call log: one row per attempt, with all request columns except ``params``.

    A request is retried until it returns status 200, up to ``MAX_ATTEMPTS`` attempts in total. An exception
    is recorded as a failed attempt, so one request's failure never stops the others. ``tasks`` is
    the maximum number of concurrent requests.
    """
    passthrough_df = requests.drop("params")
    request_columns = passthrough_df.columns
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(_CALL_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def send_with_retries(request: dict[str, Any]) -> Iterator[dict[str, Any]]:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                response = client.get(request, attempt)
            except Exception as exc:
                response = Response(error=type(exc).__name__)
            yield {name: request[name] for name in request_columns} | vars(response) | {
                "attempt": attempt
            }
            if response.http_status == HTTP_OK:
                return

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                chunk = batch.slice(start, _REQUESTS_PER_BATCH).to_pylist(
                    maps_as_pydicts="strict"
                )
                yield pa.RecordBatch.from_pylist(
                    [call for request in chunk for call in send_with_retries(request)],
                    arrow_schema,
                )

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    calls = (
        client.prepare(requests)
        .repartition(tasks, *request_columns)
        .mapInArrow(call_service, schema)
    )
    generated_id = F.xxhash64(*request_columns, "attempt", "fetched_at")
    return calls.withColumns(
        {
            "fetch_id": F.coalesce("fetch_id", generated_id),
            "landed_at": F.current_timestamp(),
        }
    )


def fetch_and_land(
    requests: DataFrame,
    key: list[str],
    client: Client,
    folder: str,
    tasks: int | None = None,
) -> DataFrame:
    """Send the requests that have no successful response in ``folder`` yet, and write the raw call log in batches.

    Returns all calls in the folder, read back from storage so that downstream actions cannot resend a request.
    """
    spark = requests.sparkSession
    schema = f"{requests.drop('params').schema.toDDL()}, {_CALL_COLUMNS}, landed_at timestamp"
    if Folder(spark, folder).exists():
        successful_calls = _read_landed_calls(spark, folder, schema).where(
            F.col("http_status") == HTTP_OK
        )
        requests = requests.join(successful_calls.select(*key), key, "left_anti")
    requests = checkpoint(requests)
    n_batches = max(1, math.ceil(requests.count() / REQUESTS_PER_COMMIT))
    for batch_index in range(n_batches):
        batch_df = requests.where(
            F.pmod(F.xxhash64(*key), F.lit(n_batches)) == batch_index
        )
        send_requests(batch_df, client, tasks).write.parquet(
            f"{folder}/calls-{generate_unique_suffix()}",
            compression=HIGH_COMPRESSION_CODEC,
        )
    return _read_landed_calls(spark, folder, schema)


def _read_landed_calls(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
