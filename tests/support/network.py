"""A fake `requests` transport adapter that returns canned responses without opening a socket."""

import io
import json
import uuid
from pathlib import Path

import requests


class FakeNetwork(requests.adapters.BaseAdapter):
    """Adapter that looks up replies by request body, then by URL, and defaults to a 404.

    A reply is a body, a (status, headers, body) tuple or an exception; a list gives one reply per
    attempt. Requests are logged to disk so tests can also inspect those sent by Spark workers.
    """

    def __init__(self, folder: Path, replies: dict):
        self.folder = folder / f"sent-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self.replies = replies

    def session(self) -> requests.Session:
        session = requests.Session()
        session.trust_env = False
        for scheme in ("http://", "https://"):
            session.mount(scheme, self)
        return session

    def sent(self, field: str = "body") -> list:
        lines = [
            line
            for file in self.folder.iterdir()
            for line in file.read_text().splitlines()
        ]
        return [json.loads(line)[field] for line in lines]

    def send(self, request, timeout=None, proxies=None, **_):
        entry = {
            "url": request.url,
            "method": request.method,
            "body": request.body.decode(),
            "login": request.headers.get("Authorization"),
            "timeout": timeout,
            "proxy": proxies.get("https"),
        }
        with open(self.folder / "log", "a") as log:
            log.write(json.dumps(entry) + "\n")
        reply = self.replies.get(
            entry["body"], self.replies.get(request.url, (404, {}, b"unknown"))
        )
        if isinstance(reply, list):
            reply = reply[min(self.sent().count(entry["body"]), len(reply)) - 1]
        if isinstance(reply, Exception):
            raise reply
        status, headers, body = reply if isinstance(reply, tuple) else (200, {}, reply)
        response = requests.Response()
        response.status_code, response.raw = status, io.BytesIO(body)
        response.url, response.request = request.url, request
        response.headers.update({"Content-Type": "text/xml"} | headers)
        return response

    def close(self):
        pass
