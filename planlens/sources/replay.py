"""A transport that replays recorded responses, to rerun an extraction without calling the API."""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.operators.ordered import add_lower_value_count, has_large_group
from planlens.schemas import PAGE_KEY
from planlens.sources.pages import get_page_metadata, join_response_bodies
from planlens.sources.paging import LANDING_SCHEMA, SendFn
from planlens.storage import measured

REQUEST_KEY = ["search_id", "page_offset", "attempt"]


class ReplayTransport:
    """Returns the nth recorded response for the nth request with a given search and offset.

    A request with no recorded response is treated as a connection failure.

    The recording is never collected or broadcast. Bodies are excluded from pagination, which would
    otherwise put all of a search's bodies in one task. Tasks instead paginate over stub responses
    (``outlines``) that keep only the status, error kind, total and plan count. The real bodies are
    joined back afterwards.
    """

    def __init__(self, raw_pages: DataFrame):
        self.raw_pages = raw_pages
        group_cols = ["search_id", "page_offset"]
        is_skewed = has_large_group(raw_pages, *group_cols)
        page_metadata = get_page_metadata(raw_pages, "http_status")
        ranked = add_lower_value_count(
            page_metadata, group_cols, F.col("page_no"), "n", split=is_skewed
        )
        plans = F.array_repeat(F.lit(0), F.col("n_plans").cast("int")).alias("plans")
        error = F.when(F.col("error_kind") == "api", True).alias("error")
        is_object = ~F.col("error_kind").eqNullSafe("malformed")
        self.outlines = measured(
            ranked.select(
                *PAGE_KEY,
                "page_offset",
                (F.col("n") + 1).cast("int").alias("attempt"),
                F.col("http_status").alias("status"),
                F.when(is_object, F.to_json(F.struct(plans, "total", error))).alias(
                    "outline"
                ),
            )
        )

    def recorded(self, searches: DataFrame) -> DataFrame:
        """Filter ``searches`` to those with recorded responses."""
        return searches.join(
            self.outlines.select("search_id").distinct(), "search_id", "left_semi"
        )

    def distribute(self, requests: DataFrame) -> DataFrame:
        """Partition by search, sorting each request before the stubs it may need, one per offset."""
        is_first_attempt = F.col("attempt") == 1
        retry_stubs = self.outlines.filter(~is_first_attempt).join(
            requests.filter(~is_first_attempt), REQUEST_KEY, "semi"
        )
        candidate_stubs = self.outlines.filter(is_first_attempt).unionByName(
            retry_stubs
        )
        n_partitions = requests.sparkSession.sparkContext.defaultParallelism
        return (
            requests.unionByName(candidate_stubs, allowMissingColumns=True)
            .repartition(n_partitions, "search_id")
            .sortWithinPartitions(
                "search_id", F.isnull("request"), "page_offset", "attempt"
            )
        )

    @staticmethod
    def serve(rows: Iterator[dict]) -> Iterator[tuple[dict, SendFn]]:
        """Pair each request with a send function that replays the stubs following it in ``rows``.

        Static so that the transport instance is not serialized to the executors.
        """
        for _, search_rows in groupby(rows, itemgetter("search_id")):
            first_row = next(search_rows)
            if first_row["request"] is not None:
                yield first_row, _make_replay_sender(first_row, search_rows)

    def finish(self, responses: DataFrame) -> DataFrame:
        sent_requests = responses.drop("http_status", "body").withColumnRenamed(
            "page_no", "request_no"
        )
        matched = measured(
            sent_requests.join(
                self.outlines.select(*REQUEST_KEY, "page_no"), REQUEST_KEY, "left"
            )
        )
        return (
            join_response_bodies(matched, self.raw_pages)
            .unionByName(matched.filter(F.isnull("page_no")), allowMissingColumns=True)
            .withColumn("page_no", F.col("request_no"))
            .select(*LANDING_SCHEMA.names)
        )


def _make_replay_sender(initial_request: dict, stubs: Iterator[dict]) -> SendFn:
    def send(request: str) -> tuple[int | None, str | None]:
        offset = json.loads(request)["offset"]
        attempt = (
            initial_request["attempt"]
            if offset == initial_request["page_offset"]
            else 1
        )
        for row in stubs:
            if (row["page_offset"], row["attempt"]) == (offset, attempt):
                return row["status"], row["outline"]
        return None, None

    return send
