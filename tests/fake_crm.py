"""A transport that notes every request in files, so that a test can see what the tasks really sent."""

import json
import os
import sys
import time
from pathlib import Path

from pyspark import cloudpickle

from dealflow.crm.client import CrmClient, Request, Response, Transport
from dealflow.crm.sandbox import sandbox_client, validating

cloudpickle.register_pickle_by_value(sys.modules[__package__])


class RecordingCrm:
    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def client(self, answer: Transport = validating, **options) -> CrmClient:
        def transport(request: Request) -> Response:
            with open(self.folder / f"{os.getpid()}.jsonl", "a") as log:
                print(
                    json.dumps({**request._asdict(), "at": time.monotonic()}), file=log
                )
            return answer(request)

        return sandbox_client(transport, **{"workers": 3, **options})

    def requests(self) -> list[dict]:
        lines = (
            line
            for file in self.folder.iterdir()
            for line in file.read_text().splitlines()
        )
        return sorted(map(json.loads, lines), key=lambda request: request["at"])

    def deals(self) -> list[tuple]:
        return [
            tuple(json.loads(request["body"]).values()) for request in self.requests()
        ]
