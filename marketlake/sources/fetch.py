"""Fetch vendor responses for a table of requests, at a bounded call rate.

Each request row (ticker, endpoint) becomes one call of a caller-supplied
``fetch(ticker, endpoint) -> str`` returning the response body; further columns of the
requests are passed on by name. A call that raises becomes a row with
``fetch_error`` and no body, so one failing ticker never stops the others.

All tasks share one call rate. The time since the start is cut into slots of
``min_interval`` seconds and dealt to the tasks in turn; a task calls only at the beginning
of its own slots. Two calls are then at least that interval apart, however many tasks
run and whenever they start, as far as the clocks of the machines agree.

Every answer is stored in the folder ``answers`` before the next call. A task that is
repeated after a lost executor takes the stored answers and asks only for the rest.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import now_literal
from marketlake.schemas import BALANCE_ENDPOINT, PRICES_ENDPOINT

Fetch = Callable[..., str]
FETCHED = ["ticker", "api_called", "extracted_at", "response_json", "fetch_error"]
FETCHED_SCHEMA = "ticker string, api_called string, extracted_at timestamp, response_json string, fetch_error string"


def fetch_requests(tracked: DataFrame, endpoints: tuple[str, ...] = (PRICES_ENDPOINT, BALANCE_ENDPOINT)) -> DataFrame:
    """One request per upper-cased ticker and endpoint."""
    calls = F.explode(F.array(*[F.lit(e) for e in endpoints]))
    return tracked.select(F.upper(F.col("ticker")).alias("ticker"), calls.alias("api_called")).distinct()


def next_slot(now: float, start: float, interval: float, task: int, tasks: int) -> float:
    """When the next slot of a task begins: every ``tasks``-th slot from its own number on."""
    turn = interval * tasks
    first = start + interval * task
    return first + max(0, -((first - now) // turn)) * turn


class Answers:
    """Answers kept in a shared folder, one file per request."""

    def __init__(self, folder: str):
        self.files, self.path = FileSystem.from_uri(folder)
        self.files.create_dir(self.path)

    def _file(self, ticker: str, api_called: str) -> str:
        return f"{self.path}/{hashlib.sha256(json.dumps([ticker, api_called]).encode()).hexdigest()}.json"

    def get(self, ticker: str, api_called: str) -> tuple[dt.datetime, str] | None:
        name = self._file(ticker, api_called)
        if self.files.get_file_info(name).type == FileType.NotFound:
            return None
        with self.files.open_input_stream(name) as file:
            fetched_at, body = json.loads(file.read())
        return dt.datetime.fromisoformat(fetched_at), body

    def put(self, ticker: str, api_called: str, fetched_at: dt.datetime, body: str) -> None:
        part = f"{self.path}/_{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as file:
            file.write(json.dumps([fetched_at.isoformat(), body]).encode())
        self.files.move(part, self._file(ticker, api_called))  # in one step, so that no half answer is read


def payload_fetch(requests: DataFrame, fetch: Fetch, answers: str, parallelism: int = 1, min_interval: float = 0.0) -> DataFrame:
    """Call ``fetch`` once per request row; see the module notes on rate, failures and ``answers``.

    Failed calls are not stored, so a repeated task tries them again.
    """
    extra = [c for c in requests.columns if c not in ("ticker", "api_called")]
    start = time.time()

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, known = TaskContext.get().partitionId(), Answers(answers)
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                ticker, api_called = request["ticker"], request["api_called"]
                answer, error = known.get(ticker, api_called), None
                if answer is None:
                    if min_interval > 0:
                        # The slot after the present moment: one that has begun may have been used.
                        time.sleep(max(0, next_slot(time.time(), start, min_interval, task, parallelism) - time.time()))
                    answer = dt.datetime.now(dt.timezone.utc), None
                    try:
                        answer = answer[0], fetch(ticker, api_called, **{c: request[c] for c in extra})
                        known.put(ticker, api_called, *answer)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                out.append((ticker, api_called, *answer, error))
            yield pd.DataFrame(out, columns=FETCHED)

    return requests.repartition(parallelism).mapInPandas(call_all, FETCHED_SCHEMA)


def landed_responses(fetched: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Successful calls as landed responses, each with a stable id; ``now`` replaces the times of the calls.

    The id is a hash of endpoint, ticker, fetch time and body, so the same
    landed row always gets the same id.
    """
    ok = fetched.where(F.col("fetch_error").isNull())
    if now is not None:
        ok = ok.withColumn("extracted_at", now_literal(now))
    response_id = F.abs(
        F.xxhash64(F.col("api_called"), F.col("ticker"), F.col("extracted_at"), F.col("response_json"))
    )
    return ok.select(response_id.alias("response_id"), "api_called", "ticker", "extracted_at", "response_json")
