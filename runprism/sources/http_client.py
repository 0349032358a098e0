"""HTTP client for GET requests to a history server. These functions run inside Spark tasks."""

import base64
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException, HTTPResponse
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa

from runprism.workers import iter_record_batches, pickle_module_by_value

RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "url_path": pa.string(),
        "url_query": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
    }
)

NO_RESPONSE = 0
_RETRYABLE_STATUSES = (NO_RESPONSE, 429, 502, 503, 504)
_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class HttpClient:
    """Client for a base URL `address`, e.g. `http://history:18080`. `opener` has the signature of `urllib.request.urlopen`."""

    address: str
    credentials: tuple[str, str] | None = field(default=None, repr=False)
    timeout: float = 30
    retry_pauses: tuple[float, ...] = (1, 4)
    opener: Callable = urlopen

    def _send(
        self, path: str, query: str | None, receive: Callable | None
    ) -> tuple[int, object]:
        request = Request(
            f"{self.address.rstrip('/')}{quote(path)}{f'?{query}' if query else ''}"
        )
        request.add_header("Accept", "*/*" if receive else "application/json")
        if self.credentials:
            token = base64.b64encode(":".join(self.credentials).encode()).decode()
            # Use an unredirected header so a redirect cannot leak credentials to another host.
            request.add_unredirected_header("Authorization", f"Basic {token}")
        try:
            try:
                response = self.opener(request, timeout=self.timeout)
            except HTTPError as http_error:
                response = http_error
            with response:
                if receive and response.status == 200:
                    return response.status, receive(_iter_chunks(response))
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            return NO_RESPONSE, f"{type(error).__name__}: {error}"

    def request(
        self, path: str, query: str | None = None, receive: Callable | None = None
    ) -> tuple[int, object]:
        """Send a GET request, retrying transient failures, and return the status and body text.

        If `receive` is given, an HTTP 200 body is streamed to it in chunks and its result replaces the text.
        """
        status, body = self._send(path, query, receive)
        for delay in self.retry_pauses:
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(delay)
            status, body = self._send(path, query, receive)
        return status, body

    def get(self, path: str, query: str | None = None) -> dict:
        """Return the response as a row. Failed requests also return a row instead of raising."""
        status, body = self.request(path, query)
        now_ns = time.time_ns()
        return dict(
            zip(
                RESPONSE_SCHEMA.names,
                (now_ns, path, query, status, body, now_ns // 1000),
                strict=True,
            )
        )

    def get_all(
        self, request_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        paths = (
            path for batch in request_batches for path in batch["url_path"].to_pylist()
        )
        return iter_record_batches(map(self.get, paths), RESPONSE_SCHEMA, "body")

    def _pages(self, offset_range: dict, page_length: int) -> Iterator[dict]:
        offset = offset_range["start"]
        while offset_range["stop"] is None or offset < offset_range["stop"]:
            page = self.get(
                offset_range["url_path"],
                offset_range["query_template"].format(offset=offset),
            )
            yield page
            if len(parse_json_array(page) or ()) < page_length:
                return
            offset += page_length

    def get_pages(
        self, batches: Iterator[pa.RecordBatch], page_length: int
    ) -> Iterator[pa.RecordBatch]:
        """Paginate through each offset range, stopping early at a partial or failed page."""
        pages = (
            page
            for batch in batches
            for offset_range in batch.to_pylist()
            for page in self._pages(offset_range, page_length)
        )
        return iter_record_batches(pages, RESPONSE_SCHEMA, "body")


def _iter_chunks(response: HTTPResponse) -> Iterator[bytes]:
    """Yield the body in chunks and verify Content-Length, since partial reads do not detect a truncated response."""
    bytes_received = 0
    try:
        while chunk := response.read(_CHUNK_BYTES):
            bytes_received += len(chunk)
            yield chunk
    except OSError as error:
        raise HTTPException(
            f"{type(error).__name__} after {bytes_received} bytes"
        ) from error
    content_length = response.headers.get("Content-Length", "")
    if content_length.isdecimal() and bytes_received < int(content_length):
        raise HTTPException(
            f"the connection was closed after {bytes_received} of {content_length} bytes"
        )


def parse_json_array(response: dict) -> list | None:
    """Return the parsed body of an HTTP 200 response if it is a JSON array, otherwise None."""
    try:
        documents = (
            json.loads(response["body"]) if response["http_status"] == 200 else None
        )
    except ValueError:
        return None
    return documents if isinstance(documents, list) else None


pickle_module_by_value(__name__)
