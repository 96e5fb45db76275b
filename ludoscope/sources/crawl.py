"""Fetch whole paging runs from the catalogue service, one task per run.

Pages of a run depend on each other (the service says where it ends), so a run
is fetched in order, while Spark spreads the runs. Requests that fail for a
passing reason are repeated; every request is logged, never with the key.
"""

from __future__ import annotations

import json
import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.session import stored
from ludoscope.sources.api import MAX_PAGES, ORDERING, PAGE_SIZE, TIMEOUT_SECONDS

MAX_ATTEMPTS = 5
LOG_SCHEMA = ("run_id bigint, page int, attempt int, query string, status int, "
              "records bigint, outcome string, body string")

# Sends one request (page number, query string) and returns (status, body).
Send = Callable[[int, str], tuple[int, str | None]]


def http_sender(url: str, key: str) -> Callable[[pd.DataFrame], Send]:
    """Requests to the service at ``url``; a request without answer has status 599."""
    def send(page: int, query: str) -> tuple[int, str | None]:
        signed = f"{url}?{query}&{urllib.parse.urlencode({'key': key})}"
        try:
            with urllib.request.urlopen(signed, timeout=TIMEOUT_SECONDS) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (urllib.error.URLError, TimeoutError):
            return 599, None
    return lambda run: send


def _object(body: str | None) -> dict | None:
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _records(content: dict | None) -> int:
    results = (content or {}).get("results")
    return len(results) if isinstance(results, list) else 0


def ends_run(page: int, body: str | None) -> bool:
    """Whether no page follows the one that was read."""
    content = _object(body) or {}
    return page >= MAX_PAGES or _records(content) == 0 or not content.get("next")


def fetch_run(run_id: int, send: Send, first: int = 1, pages: int = MAX_PAGES) -> Iterator[tuple]:
    """Request ``pages`` pages from ``first`` on, or until the run ends; yield one log row per request.

    Too many requests (429), server errors and bodies that are no JSON object are
    tried again, up to ``MAX_ATTEMPTS`` times a page; other errors end the run.
    ``outcome`` is 'read', 'again' or 'failed'.
    """
    for page in range(first, min(MAX_PAGES, first + pages - 1) + 1):
        query = urllib.parse.urlencode({"page": page, "page_size": PAGE_SIZE, "ordering": ORDERING})
        for attempt in range(1, MAX_ATTEMPTS + 1):
            status, body = send(page, query)
            content = _object(body) if status == 200 else None
            records = _records(content)
            passing = status in (200, 429) or status >= 500
            outcome = "read" if content is not None else \
                "again" if passing and attempt < MAX_ATTEMPTS else "failed"
            yield run_id, page, attempt, query, status, records, outcome, body
            if outcome != "again":
                break
        if outcome == "failed" or ends_run(page, body):
            return


def fetch_runs(runs: DataFrame, connect: Callable[[pd.DataFrame], Send]) -> DataFrame:
    """Fetch every run of ``runs`` (column ``run_id``); return the stored request log.

    ``connect`` gets the rows of one run and returns what sends its requests.
    Failed runs are named in a warning.
    """
    columns = [part.split()[0] for part in LOG_SCHEMA.split(", ")]

    def fetch(run: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(fetch_run(int(run["run_id"].iloc[0]), connect(run))), columns=columns)

    log = stored(runs.groupBy("run_id").applyInPandas(fetch, LOG_SCHEMA), "requests")
    failed = [r["run_id"] for r in log.where(F.col("outcome") == "failed").select("run_id")
              .orderBy("run_id").collect()]
    if failed:
        logging.getLogger(__name__).warning("runs not fetched to their end: %s", failed)
    return log
