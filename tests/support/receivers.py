"""Mock receivers that record requests. They run in separate processes, so requests are written to files."""

import json
import os
import sys
import time
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

from ledgerflow.delivery.receivers import Response, MockReceiver

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class RecordingReceiver(MockReceiver):
    """Record requests and respond like `MockReceiver`, except that requests to `broken_route` time out."""

    folder: Path
    broken_route: str | None = None

    def post(self, route: str, body: str) -> Response:
        self.folder.mkdir(exist_ok=True)
        temp_path = self.folder / f"{time.time_ns()}-{os.getpid()}.draft"
        temp_path.write_text(json.dumps([route, body]))
        temp_path.rename(temp_path.with_suffix(".json"))
        if route == self.broken_route:
            raise TimeoutError("timed out")
        return super().post(route, body)

    def bodies(self) -> list[tuple[str, str]]:
        """Return the route and body of each request, in arrival order."""
        return [
            tuple(json.loads(path.read_text()))
            for path in sorted(self.folder.glob("*.json"))
        ]

    def keys(self) -> list[tuple[str, list[str]]]:
        return [
            (route, [row["sage_id"] for row in json.loads(body)])
            for route, body in self.bodies()
        ]


class CrashingReceiver(RecordingReceiver):
    """Simulate a worker crash by exiting after the first request recorded across all processes."""

    def post(self, route: str, body: str) -> Response:
        response = super().post(route, body)
        if len(self.bodies()) == 1:
            os._exit(1)
        return response
