"""Clients for remote services, made from the standard library.

Pass them to the jobs with their settings bound, for example
``functools.partial(HttpTransport, {"api.example.com": {"appid": key}})``.
Each task makes its own client. Credentials are added to a request as it is
sent and are masked in redirects and errors, so they never enter rows.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode, urljoin, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

from smogflow.sources.downloads import BUSY, PAUSES
from smogflow.sources.storage import BLOCK


class NoRedirects(HTTPRedirectHandler):
    """Leaves a redirect to the caller, who records where it leads."""

    def redirect_request(self, *args):
        return None


class HttpTransport:
    """Gets URLs; ``credentials`` holds query parameters by host, sent to that host over https only."""

    def __init__(self, credentials: dict[str, dict[str, str]] | None = None, opener=None):
        self.credentials = credentials or {}
        self.opener = opener or build_opener(NoRedirects)

    def masked(self, text: str) -> str:
        for secret in {v for params in self.credentials.values() for v in params.values()}:
            text = text.replace(quote_plus(secret), "***").replace(secret, "***")
        return text

    def opened(self, url: str, timeout: float) -> tuple:
        """The answer to a request as (status, location, body still to be read)."""
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https"):
            raise ValueError("only http and https addresses are fetched")
        own = self.credentials.get(parts.hostname, {}) if parts.scheme == "https" else {}
        sent = parts._replace(query="&".join(filter(None, [parts.query, urlencode(own)])), fragment="").geturl()
        try:
            answer = self.opener.open(Request(sent), timeout=timeout)
            return answer.status, None, answer
        except HTTPError as answer:
            location = answer.headers.get("Location")
            return answer.code, location and self.masked(urljoin(url, location)), answer
        except Exception as error:
            raise self.failure(error) from None

    def failure(self, error: Exception) -> ConnectionError:
        return ConnectionError(self.masked(f"{type(error).__name__}: {error}"))

    def get(self, url: str, timeout: float, context: dict) -> tuple[int, str | None, bytes]:
        status, location, body = self.opened(url, timeout)
        try:
            with body:
                return status, location, body.read()
        except Exception as error:
            raise self.failure(error) from None

    def stream(self, url: str, timeout: float) -> tuple[int, str | None, Iterator[bytes]]:
        """As ``get``, but the body comes in blocks, read as they are asked for; one cut short is an error."""
        status, location, body = self.opened(url, timeout)

        def blocks() -> Iterator[bytes]:
            stated, size = body.headers.get("Content-Length"), 0
            try:
                with body:
                    while block := body.read(BLOCK):
                        size += len(block)
                        yield block
            except Exception as error:
                raise self.failure(error) from None
            if stated is not None and size != int(stated):
                raise ConnectionError(f"{size} of {stated} bytes arrived")

        if status != 200:
            body.close()
        return status, location, blocks()


class BulkIndexTransport:
    """Sends documents to a search service's ``_bulk`` endpoint.

    ``version_col`` names a whole-number column by which the service keeps the
    latest document of an id; it answers 409 where it has a later one already.
    """

    def __init__(self, base_url: str, headers: dict[str, str] | None = None, version_col: str | None = None,
                 timeout: float = 60.0, opener=None, pauses: tuple[float, ...] = PAUSES):
        self.pauses = pauses
        self.base_url, self.headers, self.version_col = base_url.rstrip("/"), headers or {}, version_col
        self.timeout, self.opener = timeout, opener or build_opener()

    def ping(self) -> bool:
        try:
            with self.opener.open(Request(self.base_url, headers=self.headers), timeout=self.timeout) as answer:
                return answer.status == 200
        except OSError:
            return False

    def send(self, chunk) -> list[tuple[str, str | None]]:
        """Outcome of each document; those that the service is too busy for are sent again after growing pauses.

        A document whose column ``_deleted`` is true is removed from the index.
        """
        documents, outcomes = chunk.to_pylist(), [("rejected", "the service stayed busy")] * chunk.num_rows
        due = list(range(len(documents)))
        for pause in (*self.pauses, None):
            later = []
            for place, (status, error) in zip(due, self.answers([dict(documents[i]) for i in due])):
                if status in BUSY:
                    later.append(place)
                elif status < 300 or (self.version_col and status == 409) or (documents[place].get("_deleted") and status == 404):
                    outcomes[place] = ("indexed", None)
                else:
                    outcomes[place] = ("rejected", json.dumps(error))
            due = later
            if not due or pause is None:
                break
            time.sleep(pause)
        return outcomes

    def answers(self, documents: list[dict]) -> list[tuple[int, object]]:
        """Status and error of each document in one request."""
        lines = []
        for document in documents:
            action, deleted = {"_index": document.pop("_index"), "_id": document.pop("_id")}, document.pop("_deleted", False)
            if self.version_col:
                action |= {"version": document.pop(self.version_col), "version_type": "external_gte"}
            lines += [json.dumps({"delete": action})] if deleted else [json.dumps({"index": action}), json.dumps(document, default=str)]
        request = Request(f"{self.base_url}/_bulk", ("\n".join(lines) + "\n").encode(),
                          self.headers | {"Content-Type": "application/x-ndjson"}, method="POST")
        try:
            with self.opener.open(request, timeout=self.timeout) as answer:
                results = [next(iter(item.values())) for item in json.load(answer)["items"]]
        except HTTPError as error:
            if error.code not in BUSY:
                raise
            return [(error.code, None)] * len(documents)
        return [(r["status"], r.get("error")) for r in results]
