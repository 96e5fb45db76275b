"""Flatten landed API responses continuously, one paging run at a time.

Responses land in fetch order, which is not request order: a retry can land
before the failure it replaces, and runs land interleaved. After every
micro-batch the runs that it touched are walked again over all their landed
responses. A run whose walk ends without an error has all its pages, and its
records are emitted; an error may only mean that a page hasn't landed yet. If a
later response changes a run, its new records replace the earlier ones.

Every micro-batch writes into folders named by its batch id, replacing them on a
replay, so a restarted stream neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.session import fresh_dir
from ludoscope.sources import pages
from ludoscope.streaming.sources import read_table_stream


class PageStreamState:
    """Folders of landed, quarantined, walked-run and record rows per batch."""

    def __init__(self, spark: SparkSession, root: str, decoded_schema, flat_schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {
            "landed": decoded_schema,
            "quarantine": "fetch_id bigint, run_id bigint, page int, status int, reason string",
            "walked": "run_id bigint",
            "records": flat_schema,
        }
        for name, schema in self.schemas.items():
            spark.createDataFrame([], schema).write.mode("overwrite") \
                .parquet(f"{self.root}/{name}/batch=-1")

    def put(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def get(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop("batch")

    def current_records(self) -> DataFrame:
        """Records of every run as of the last micro-batch that touched it."""
        latest = self.spark.read.parquet(f"{self.root}/walked").groupBy("run_id") \
            .agg(F.max("batch").alias("batch"))
        return self.spark.read.parquet(f"{self.root}/records") \
            .join(latest, ["run_id", "batch"]).select(*pages.FLAT_COLUMNS)


def flatten_page_stream(stream: DataFrame, state: PageStreamState, checkpoint: str) -> None:
    """Land, quarantine and flatten the responses that have arrived, then stop.

    Call it again with the same state and checkpoint to take up later arrivals.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = pages.decode_pages(batch)
        state.put("landed", decoded, batch_id)
        state.put("quarantine", pages.quarantine(decoded), batch_id)
        state.put("walked", batch.select("run_id").distinct(), batch_id)
        touched = state.spark.read.parquet(f"{state.root}/walked/batch={batch_id}")
        runs = state.get("landed").join(touched, "run_id", "left_semi")
        records = pages.flatten_pages(pages.read_pages(runs)).select(*pages.FLAT_COLUMNS)
        state.put("records", records, batch_id)

    q = stream.writeStream.foreachBatch(handle).trigger(availableNow=True) \
        .option("checkpointLocation", checkpoint).start()
    q.awaitTermination()


def page_stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Records of every loaded run, emitted once each from the response stream."""
    base = fresh_dir(spark, "page-stream")
    stream = read_table_stream(spark, root, "api_pages")
    decoded_schema = pages.decode_pages(spark.read.schema(stream.schema).parquet(
        f"{root.rstrip('/')}/api_pages.parquet")).schema
    flat_schema = pages.flatten_pages(pages.read_pages(pages.decode_pages(
        spark.createDataFrame([], stream.schema)))).select(*pages.FLAT_COLUMNS).schema
    state = PageStreamState(spark, f"{base}/tables", decoded_schema, flat_schema)
    flatten_page_stream(stream, state, f"{base}/checkpoint")
    return state.current_records()
