"""Paginated catalogue REST service as a Spark data source.

``spark.read.format("catalog_api")`` fetches pages ``first_page`` ..
``last_page`` of the games endpoint (``page_size`` games a page, ordered by
``ordering``) in parallel page ranges: one input partition per range, each
fetching its pages in order with a per-request timeout. Every response is a
row ``(run_id, page, requested_at, status, body)``; HTTP errors are data,
not exceptions, so the serial cut-off rules can be replayed afterwards
with ``sources.pages``. The API key is passed as an option and never
appears in the rows.

``replay_fetch`` answers the same requests from landed responses, as a join, so that a
crawl can be repeated from what was stored.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ludoscope.operators.pick import last_per_key
from ludoscope.sources import tables

PAGE_SIZE = 40
ORDERING = "-rating"
MAX_PAGES = 250
TIMEOUT_SECONDS = 30

SCHEMA = "run_id bigint, page int, requested_at timestamp, status int, body string"


class PageRange(InputPartition):
    def __init__(self, run_id: int, first: int, last: int):
        self.run_id, self.first, self.last = run_id, first, last


class CatalogApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.first = int(options.get("first_page", 1))
        self.last = int(options.get("last_page", MAX_PAGES))
        self.ranges = max(1, int(options.get("partitions", 8)))
        self.runs = [int(r) for r in str(options.get("run_ids", "0")).split(",") if r != ""]

    def partitions(self) -> list[PageRange]:
        """``partitions`` page ranges in all, spread over the runs."""
        n = self.last - self.first + 1
        per_run = max(1, -(-self.ranges // max(1, len(self.runs))))
        size = max(1, -(-n // per_run))
        return [PageRange(run, lo, min(self.last, lo + size - 1))
                for run in self.runs for lo in range(self.first, self.last + 1, size)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield _fetch(self.options, partition.run_id, page)


def _fetch(options: dict, run_id: int, page: int) -> tuple:
    query = {"page": page, "page_size": int(options.get("page_size", PAGE_SIZE)),
             "ordering": options.get("ordering", ORDERING)}
    if options.get("key"):
        query["key"] = options["key"]
    url = f"{options['url']}?{urllib.parse.urlencode(query)}"
    at = dt.datetime.now(dt.timezone.utc)
    try:
        with urllib.request.urlopen(url, timeout=float(options.get("timeout", TIMEOUT_SECONDS))) as r:
            return run_id, page, at, r.status, r.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return run_id, page, at, e.code, body
    except (urllib.error.URLError, TimeoutError) as e:
        return run_id, page, at, 0, json.dumps({"error": str(e)})


class CatalogApiDataSource(DataSource):
    """``catalog_api``: one row per requested page of the catalogue endpoint."""

    @classmethod
    def name(cls) -> str:
        return "catalog_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> CatalogApiReader:
        return CatalogApiReader(self.options)


def register(spark) -> None:
    """Register ``catalog_api``; its code travels with the tasks, so Python
    workers need not have this package installed."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CatalogApiDataSource)


def fetch_pages(spark, url: str | None = None, key: str | None = None, run_id: int = 0,
                first_page: int = 1, last_page: int = MAX_PAGES, partitions: int = 8,
                **options):
    """DataFrame of fetched pages, ``partitions`` page ranges fetched in parallel."""
    register(spark)
    reader = spark.read.format("catalog_api").option("run_ids", str(run_id)) \
        .option("first_page", first_page).option("last_page", last_page) \
        .option("partitions", partitions)
    if url:
        reader = reader.option("url", url)
    if key:
        reader = reader.option("key", key)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def replay_fetch(spark, root: str, last_page: int = MAX_PAGES):
    """Pages 1 to ``last_page`` of every landed run as the service last answered them.

    A page that never landed has status 404 and no body.
    """
    landed = tables.api_pages(spark, root)
    answers = last_per_key(landed, {"run_id": "run_id", "page": "page"},
                           [F.col("requested_at"), F.col("fetch_id")], ["requested_at", "fetch_id", "status", "body"])
    asked = landed.select("run_id").distinct() \
        .select("run_id", F.explode(F.sequence(F.lit(1), F.lit(last_page))).alias("page"))
    return asked.join(answers, ["run_id", "page"], "left").select(
        "run_id", "page", "requested_at",
        F.when(F.col("fetch_id").isNull(), 404).otherwise(F.col("status")).alias("status"), "body")
