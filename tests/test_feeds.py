"""Messages reach a client; no endpoint is needed."""

import collections
import contextlib
import json
import urllib.request
import uuid

import pytest

from changefeed.plans import counts, feeds
from changefeed.sinks.feeds import HttpJsonPoster, send_messages


def client_of(folder, refused=None):
    """Clients that keep what they are sent in a file of their own, and refuse one text."""

    class FileClient:
        def __init__(self):
            self.file = open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8")

        def send(self, text):
            if text == refused:
                raise OSError("refused")
            self.file.write(text + "\n")

        def close(self):
            self.file.write("closed\n")
            self.file.close()

    return FileClient


def sent_to(folder):
    """The messages of all clients, each of which must have been closed at its end."""
    sent = collections.Counter()
    for path in folder.iterdir():
        lines = path.read_text("utf-8").splitlines()
        assert lines[-1] == "closed" and "closed" not in lines[:-1]
        sent.update(lines[:-1])
    return sent


@pytest.mark.parametrize("feed", [feeds.websocket_order_feed, feeds.websocket_counter_feed, feeds.batched_order_feed])
def test_feeds_send_each_message_once(spark, data_dir, tmp_path, feed):
    kept = collections.Counter(r.message for r in feed(spark, f"{data_dir}/sf0.001", client_of(tmp_path)).collect())
    assert kept and sent_to(tmp_path) == kept


def test_counter_feed_has_counters_and_resets(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    expected = counts.counter_messages(spark, tables).count() + counts.reset_messages(spark, tables).count()
    assert feeds.websocket_counter_feed(spark, tables).count() == expected


def test_a_refused_message_fails_the_batch_and_closes_the_client(spark, tmp_path):
    messages = spark.createDataFrame([("a",), ("b",), ("c",)], "message string").coalesce(1)
    with pytest.raises(Exception, match="refused"):
        send_messages(messages, client_of(tmp_path, refused="b"))
    assert set(sent_to(tmp_path)) == {"a"}


def test_http_requests(monkeypatch):
    """Through a stand-in for the function that opens a URL."""
    requests, answers = [], [200, 204, 500]

    def answer(request, timeout):
        requests.append(request)
        return contextlib.nullcontext(collections.namedtuple("Answer", "status")(answers[len(requests) - 1]))

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    poster, message = HttpJsonPoster("http://dashboard.test/orders"), json.dumps({"city": "深圳"}, ensure_ascii=False)
    poster.send(message)
    poster.send("{}")
    with pytest.raises(OSError, match="500"):
        poster.send("{}")
    assert requests[0].data == message.encode() and requests[0].method == "POST"
    assert requests[0].get_header("Content-type") == "application/json; charset=utf-8"
