"""Message feeds: deliver each message of a DataFrame to an endpoint.

Each partition opens its own client from a factory the caller supplies, so two
feeds never share a connection and no message passes through the Spark
driver.  Delivery is at-least-once: a retried task sends its partition again.
A failed send raises, which fails the task and, after retries, the batch.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

# Ship this module's writers to the Python workers with the task itself, so
# the feeds work on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MessageClient(Protocol):
    """What a feed needs from an endpoint client (WebSocket, HTTP, queue, file)."""

    def send(self, text: str) -> None: ...

    def close(self) -> None: ...


ClientFactory = Callable[[], MessageClient]


def send_messages(messages: DataFrame, client_factory: ClientFactory, column: str = "message") -> None:
    """Send every value of ``column``, one text frame or request per message, one client per partition."""

    def deliver(rows):
        client = client_factory()
        try:
            for row in rows:
                client.send(row[column])
        finally:
            client.close()

    messages.select(column).foreachPartition(deliver)


def print_rows(rows: Iterable[Row]) -> None:
    """Print every row where it is, so that no table goes through the driver."""
    for row in rows:
        print(*row, sep="\t", flush=True)


class HttpJsonPoster:
    """POSTs each message as one UTF-8 ``application/json`` request; any non-2xx status raises."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def send(self, text: str) -> None:
        request = urllib.request.Request(
            self.url,
            data=text.encode("utf-8"),
            headers={"Content-Type": "application/json; charset=utf-8"},
            method="POST",
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            if not 200 <= response.status < 300:
                raise OSError(f"POST {self.url} answered {response.status}")

    def close(self) -> None:
        pass


def http_poster(url: str, timeout: float = 10.0) -> ClientFactory:
    """Factory of :class:`HttpJsonPoster` clients for ``url``."""
    return lambda: HttpJsonPoster(url, timeout)
