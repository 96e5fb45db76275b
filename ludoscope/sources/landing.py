"""Land catalogue pages so that a stopped fetch goes on where it stood.

The landed pages are the only record of progress: a row holds a page and says whether
its run goes on, has ended or has failed. Each step fetches the next pages of all
open runs side by side and writes them to a folder of its own. All of a run's pages of
one step stand in one file, so a step that was stopped while writing leaves some runs
further than others, but never a page without its progress or a gap.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.sources.crawl import Send, ends_run, fetch_run

#: ``state`` is 'more', 'last' (the page ended its run) or 'failed' (no page: the run failed here).
LANDED = "run_id bigint, page int, attempt int, body string, records bigint, state string"
PAGES_PER_STEP = 50


def land_pages(runs: DataFrame, connect: Callable[[pd.DataFrame], Send], root: str,
               pages_per_step: int = PAGES_PER_STEP) -> DataFrame:
    """Fetch every run of ``runs`` (column run_id) to its end; return all landed pages.

    ``connect`` gets the rows of one run and returns what sends its requests. Calling this
    again with the same ``root`` sends no request for a landed page, nor for a run that has
    ended or failed. A stop loses at most ``pages_per_step`` pages of each run. Failed runs
    are named in a warning; their earlier pages stay.
    """
    spark = runs.sparkSession
    names = [part.split()[0] for part in LANDED.split(", ")]
    # An empty append creates the folder.
    spark.createDataFrame([], f"{LANDED}, step string").write.mode("append").partitionBy("step").parquet(root)

    def fetch(run: pd.DataFrame) -> pd.DataFrame:
        run_id, first = int(run["run_id"].iloc[0]), int(run["next_page"].iloc[0])
        rows = []
        for _, page, attempt, _, _, records, outcome, body in fetch_run(run_id, connect(run), first, pages_per_step):
            if outcome == "failed":
                rows.append((run_id, page, attempt, None, 0, "failed"))
            elif outcome == "read":
                rows.append((run_id, page, attempt, body, records, "last" if ends_run(page, body) else "more"))
        return pd.DataFrame(rows, columns=names)

    while True:
        # Read anew in each step: the files of the step before have just been added.
        landed = spark.read.schema(f"{LANDED}, step string").parquet(root)
        progress = landed.groupBy("run_id").agg((F.max("page") + 1).alias("next_page"),
                                                F.bool_or(F.col("state") != "more").alias("closed"))
        waiting = runs.join(progress, "run_id", "left").where(~F.coalesce("closed", F.lit(False))) \
            .withColumn("next_page", F.coalesce("next_page", F.lit(1))).drop("closed")
        if waiting.isEmpty():
            break
        waiting.groupBy("run_id").applyInPandas(fetch, LANDED).write \
            .option("maxRecordsPerFile", 0).parquet(f"{root}/step={uuid.uuid4().hex}")
    failed = [r["run_id"] for r in landed.where(F.col("state") == "failed").select("run_id").orderBy("run_id").collect()]
    if failed:
        logging.getLogger(__name__).warning("runs not fetched to their end: %s", failed)
    return landed.where(F.col("state") != "failed").select(
        "run_id", "page", "attempt", "body", "records", (F.col("state") == "last").alias("is_last"))
