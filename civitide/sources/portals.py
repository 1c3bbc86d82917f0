"""Harvest open-data portals through the CKAN action API.

Executors send the requests and write every response to a landing directory as JSON Lines.
Downstream steps read the stored responses, so reusing them never repeats a request, and an
interrupted harvest fetches only what is missing. Use a new landing directory for each harvest.
"""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from civitide import schemas
from civitide.functions.strict_json import is_complete, parse_document
from civitide.functions.text import is_non_empty
from civitide.operators.catalogue.build import CatalogueBuild
from civitide.operators.catalogue.organizations import (
    answers,
    extract_listed_organizations,
)
from civitide.operators.ordered import count_before, scan
from civitide.scratch import materialize, materialize_measured
from civitide.sinks.commits import CommitLog

# Takes a URL and a 1-based attempt number. Returns the HTTP status and body, both None if there
# was no response. A raised exception is also treated as no response.
Fetch = Callable[[str, int], tuple[int | None, str | None]]

PAGE_SIZE = 1000

# A task flushes its buffered responses once their bodies total this many characters.
_MAX_BUFFERED_CHARS = 2**20

_LISTING_ENDPOINT = "package_search"
_DETAIL_ENDPOINTS = ("organization_list", "organization_show", "datastore_search")

_REQUEST_COLUMNS = [*schemas.PORTAL.names, "endpoint", "argument"]
_REPLY_SCHEMA = schemas.record(
    schemas.drop_fields(schemas.RAW_TABLES["portal_replies"], "seq_no"),
    attempt=schemas.INT,
)
_LANDING_SCHEMA = schemas.record(
    _REPLY_SCHEMA,
    fetched_at=schemas.TIMESTAMP,
    is_answer=schemas.BOOLEAN,
    item_count=schemas.INT,
    listed=schemas.LONG,
)


class Portal(NamedTuple):
    """A portal's name and URLs. The action name is appended directly to ``api_url``."""

    site_name: str
    api_url: str
    site_url: str
    portal_url: str


class IncompleteHarvestError(RuntimeError):
    """Raised when listing pages could not be fetched. Fetched pages are kept for the next run."""


def http_get(
    url: str, attempt: int = 1, timeout_seconds: float = 60.0
) -> tuple[int | None, str | None]:
    """Send a GET request, with exponential backoff on retries. The default :data:`Fetch`."""
    time.sleep(min(2 ** (attempt - 1) - 1, timeout_seconds))
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


class Harvest:
    """A resumable harvest of ``portals`` into the ``landing`` directory.

    At most ``connections`` requests run concurrently, and each is tried up to ``attempts`` times.
    Responses are committed in batches of ``calls_per_commit``, or ``pages_per_commit`` for the
    much larger listing pages, so a killed harvest loses at most one batch. Each batch is a Spark
    job, so the batch size grows if a pass over the requests would need more than ``most_commits``
    batches. Set ``most_commits`` to None to keep the batch size fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        portals: Sequence[Portal],
        landing: str,
        fetch: Fetch = http_get,
        page_size: int = PAGE_SIZE,
        connections: int = 8,
        attempts: int = 3,
        calls_per_commit: int = 2000,
        pages_per_commit: int = 16,
        most_commits: int | None = 16,
    ):
        self.spark = spark
        self.landing = landing
        self.fetch = fetch
        self.page_size = page_size
        self.connections = connections
        self.attempts = attempts
        self.most_commits = most_commits
        self._per_commit = dict.fromkeys(_DETAIL_ENDPOINTS, calls_per_commit) | {
            _LISTING_ENDPOINT: pages_per_commit
        }
        self._queries = {
            _LISTING_ENDPOINT: f"?rows={page_size}&start=",
            "organization_list": "",
            "organization_show": "?id=",
            "datastore_search": "?limit=0&id=",
        }
        portal_rows = [
            {**portal._asdict(), "portal_no": n} for n, portal in enumerate(portals)
        ]
        fields = [(name, pa.string()) for name in Portal._fields] + [
            ("portal_no", pa.int64())
        ]
        self._portals = spark.createDataFrame(
            pa.Table.from_pylist(portal_rows, pa.schema(fields))
        )

    def packages(self) -> DataFrame:
        """Fetch all listed packages in a common schema, with ``page_start`` and ``package_pos``.

        Each portal's first page gives its package count; the remaining pages of all portals are
        then fetched in parallel. Gaps left by short pages are backfilled until none remain. If a
        page gets no valid response, the harvest fails rather than silently dropping packages.
        """
        page_offsets_sql = f"sequence(0L, greatest(listed - 1, 0), {self.page_size})"
        gap_offsets_sql = (
            "IF(covered < following, sequence(covered, following - 1, widest), NULL)"
        )
        failed_sites = self._land_pages(
            self._portals.selectExpr("site_name", "0L AS start")
        )
        first_pages_df = self._pages().filter("page_start = 0")
        offsets_df = first_pages_df.selectExpr(
            "site_name", f"explode({page_offsets_sql}) AS start"
        )
        failed_sites += self._land_pages(offsets_df)
        while True:
            pages_df = self._pages().filter(~F.col("site_name").isin(failed_sites))
            offsets_df = pages_df.selectExpr(
                "site_name", f"explode({gap_offsets_sql}) AS start"
            )
            if offsets_df.isEmpty():
                break
            failed_sites += self._land_pages(offsets_df)
        if failed_sites:
            raise IncompleteHarvestError(
                f"Pages of {', '.join(sorted(failed_sites))} are missing."
            )

        coverage_df = self._pages().select(
            "site_name", "argument", "page_start", "covered_before"
        )
        return (
            answers(
                self._landed(_LISTING_ENDPOINT).filter("is_answer"), _LISTING_ENDPOINT
            )
            .join(materialize(coverage_df), ["site_name", "argument"])
            .select("*", F.posexplode("result.results").alias("place", "package"))
            .filter("page_start + place >= covered_before")
            .selectExpr(
                "site_name",
                "page_start + place AS package_pos",
                "page_start",
                "fetched_at",
                "package.*",
            )
        )

    def details(
        self,
        packages_df: DataFrame,
        list_request_counts: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Fetch the details that a catalogue load needs and return the response to every attempt.

        Fetches organization lists, the details of each listed organization, and the columns of
        each datastore table in ``packages_df`` that the load will keep. A request is retried until
        it succeeds or exhausts its attempts, counted across restarts. For portals that return
        partial organization lists, ``list_request_counts`` sets the exact number of list requests.
        """
        counts_by_site = F.create_map(
            *[
                F.lit(item)
                for pair in (list_request_counts or {}).items()
                for item in pair
            ]
        )
        list_requests_df = self._portals.withColumn(
            "argument", F.lit(None).cast("string")
        )
        self._land(
            "organization_list",
            list_requests_df,
            counts_by_site.cast("map<string, int>")[F.col("site_name")],
        )

        slugs_df = extract_listed_organizations(
            self._landed("organization_list").filter("is_answer")
        )
        slugs_df = slugs_df.filter(is_non_empty("argument"))
        self._land("organization_show", slugs_df.join(self._portals, "site_name"))

        datastore_tables_df = (
            CatalogueBuild(packages_df, self.replies())
            .resolved_resources.filter(
                "is_datastore AND NOT is_copy AND resource_id <> ''"
            )
            .selectExpr("site_name", "resource_id AS argument")
        )
        self._land(
            "datastore_search", datastore_tables_df.join(self._portals, "site_name")
        )
        response_columns = ["attempt", "status", "body", "is_answer", "item_count"]
        return self._landed(*_DETAIL_ENDPOINTS).select(
            "site_name", "endpoint", "argument", *response_columns
        )

    def unanswered(self) -> DataFrame:
        """Return the detail requests with no valid response, and their number of ``attempts``."""
        return (
            self._landed(*_DETAIL_ENDPOINTS)
            .groupBy("site_name", "endpoint", "argument")
            .agg(
                F.count("*").alias("attempts"),
                F.bool_or("is_answer").alias("is_answered"),
            )
            .filter("NOT is_answered")
            .drop("is_answered")
        )

    def replies(self) -> DataFrame:
        """Return the stored detail responses as the raw table that a catalogue load reads."""
        request_hash = F.shiftrightunsigned(F.xxhash64(*_REQUEST_COLUMNS), 12)
        seq_no = (
            F.shiftleft(F.least("attempt", F.lit(2047)).cast("bigint"), 52)
            + request_hash
        )
        sequenced_df = self._landed(*_DETAIL_ENDPOINTS).withColumn("seq_no", seq_no)
        return sequenced_df.to(schemas.RAW_TABLES["portal_replies"])

    def raw_tables(self) -> dict[str, DataFrame]:
        """Run the full harvest and return the two raw portal tables for a catalogue load."""
        listing_df = self.packages().join(self._portals, "site_name")
        listing_df = listing_df.withColumn(
            "seq_no", F.shiftleft("portal_no", 40) + F.col("package_pos")
        )
        packages_df = materialize(listing_df.to(schemas.RAW_TABLES["portal_packages"]))
        self.details(packages_df)
        return {"portal_packages": packages_df, "portal_replies": self.replies()}

    def _commits(self, endpoint: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.landing}/{endpoint}")

    def _landed(self, *endpoints: str) -> DataFrame:
        paths = [
            commit.path for name in endpoints for commit in self._commits(name).all()
        ]
        return self.spark.read.schema(_LANDING_SCHEMA).json(paths)

    def _pages(self) -> DataFrame:
        """Return one row per fetched page, with cumulative listing coverage and the next offset."""
        portal_window = Window.partitionBy("site_name")
        ordered_window = portal_window.orderBy("page_start")
        next_offset = F.least(
            F.lead("page_start").over(ordered_window),
            F.min("listed").over(portal_window),
        )
        return (
            self._landed(_LISTING_ENDPOINT)
            .filter("is_answer")
            .select("site_name", "argument", "item_count", "listed")
            .withColumn("page_start", F.col("argument").cast("bigint"))
            .withColumn(
                "covered", F.max(F.expr("page_start + item_count")).over(ordered_window)
            )
            .withColumn("covered_before", F.lag("covered", 1, 0).over(ordered_window))
            .withColumns(
                {
                    "following": next_offset,
                    "widest": F.max("item_count").over(portal_window),
                }
            )
        )

    def _land_pages(self, offsets_df: DataFrame) -> list[str]:
        """Fetch the pages at the given offsets and return the names of portals with failed pages.

        A listing with a missing page is unusable, so the retry limit for pages resets on each run.
        """
        calls = offsets_df.selectExpr("site_name", "string(start) AS argument")
        calls = self._calls(_LISTING_ENDPOINT, calls.join(self._portals, "site_name"))
        for _ in range(self.attempts):
            if not self._attempt(
                _LISTING_ENDPOINT,
                self._progress(_LISTING_ENDPOINT, calls).filter("NOT is_answered"),
            ):
                return []
        failed_df = self._progress(_LISTING_ENDPOINT, calls).filter("NOT is_answered")
        return [site for (site,) in failed_df.select("site_name").distinct().collect()]

    def _land(
        self, endpoint: str, calls: DataFrame, repeat_count: Column | None = None
    ) -> None:
        """Send each request ``repeat_count`` times if set, else until success or the retry limit."""
        is_pending = ~F.col("is_answered") & (F.col("attempt") <= self.attempts)
        if repeat_count is not None:
            is_pending = F.coalesce(F.col("attempt") <= repeat_count, is_pending)
        calls = self._calls(endpoint, calls)
        while self._attempt(
            endpoint, self._progress(endpoint, calls, repeat_count).filter(is_pending)
        ):
            pass

    def _calls(self, endpoint: str, calls: DataFrame) -> DataFrame:
        return materialize(
            calls.withColumn("endpoint", F.lit(endpoint))
            .select(*_REQUEST_COLUMNS)
            .distinct()
        )

    def _progress(
        self, endpoint: str, calls: DataFrame, repeat_count: Column | None = None
    ) -> DataFrame:
        """Return each request with its ``is_answered`` flag and next ``attempt`` number.

        If ``repeat_count`` is set, also return a row for every later attempt up to that count.
        """
        unsent_df = calls.selectExpr("*", "0 AS attempt", "false AS is_answer")
        next_attempt = F.max("attempt") + 1
        upcoming_attempts = F.sequence(
            next_attempt,
            (
                next_attempt
                if repeat_count is None
                else F.greatest(next_attempt, repeat_count)
            ),
        )
        return (
            unsent_df.unionByName(self._landed(endpoint).select(*unsent_df.columns))
            .groupBy(*_REQUEST_COLUMNS)
            .agg(
                upcoming_attempts.alias("ahead"),
                F.bool_or("is_answer").alias("is_answered"),
                (F.min("attempt") == 0).alias("is_wanted"),
            )
            .filter("is_wanted")
            .select(
                *_REQUEST_COLUMNS, "is_answered", F.explode("ahead").alias("attempt")
            )
        )

    def _attempt(self, endpoint: str, pending_df: DataFrame) -> int:
        """Send pending requests in batches, commit the responses and return the request count."""
        argument = F.url_encode(F.coalesce("argument", F.lit("")))
        url = F.concat("api_url", "endpoint", F.lit(self._queries[endpoint]), argument)
        pending_df = pending_df.select(
            *_REQUEST_COLUMNS, "attempt", url.alias("url")
        ).withColumn("lot", F.xxhash64("url"))
        pending_df, metrics = materialize_measured(pending_df, calls=F.count("*"))
        if not metrics["calls"]:
            return 0
        # Order by URL hash to distribute each portal's requests across all batches.
        pending_df = scan(
            pending_df,
            [],
            ["lot", "attempt"],
            F.shiftright("lot", 54),
            place=count_before(),
        )
        pending_df = materialize(pending_df)
        batch_size = self._per_commit[endpoint]
        if self.most_commits:
            batch_size = max(
                batch_size, math.ceil(metrics["calls"] / self.most_commits)
            )
        for start in range(0, metrics["calls"], batch_size):
            responses_df = (
                pending_df.filter(F.col("place").between(start, start + batch_size - 1))
                .repartition(min(self.connections, metrics["calls"]))
                .mapInArrow(_make_fetcher(self.fetch), _REPLY_SCHEMA)
            )
            with self._commits(endpoint).write() as path:
                _validate_replies(responses_df, endpoint).write.json(path)
        return metrics["calls"]


def summarize_listing(packages_df: DataFrame) -> DataFrame:
    """Return each package's listing position, identifiers, and keyword and resource counts."""
    return packages_df.selectExpr(
        "site_name",
        "package_pos",
        "page_start",
        "id",
        "name",
        "title",
        "organization.name AS org_slug",
        "coalesce(array_size(keywords.en), 0) AS keyword_count",
        "coalesce(array_size(resources), 0) AS resource_count",
    )


def _validate_replies(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Add a validity flag (``is_answer``), item count and reported total (``listed``) to responses.

    A valid response has status 200 and a complete JSON body with the expected result type. A
    listing page must also contain packages, unless its offset is at or past the listing's end.
    """
    result = F.col("_parsed.body.result")
    item_paths = {
        _LISTING_ENDPOINT: "$.results",
        "organization_list": "$",
        "datastore_search": "$.fields",
    }
    item_count = F.lit(None).cast("int")
    if endpoint in item_paths:
        item_count = F.array_size(
            F.try_variant_get(result, item_paths[endpoint], "array<variant>")
        )
    total_count = F.try_variant_get(result, "$.count", "bigint")
    if endpoint == _LISTING_ENDPOINT:
        is_past_end = F.col("argument").cast("bigint") >= total_count
        has_valid_result = F.when(is_past_end, item_count >= 0).when(
            ~is_past_end, item_count > 0
        )
    elif endpoint == "organization_list":
        has_valid_result = item_count >= 0
    else:
        has_valid_result = F.schema_of_variant(result).startswith("OBJECT")
    is_valid = (
        (F.col("status") == 200) & is_complete(F.col("_parsed")) & has_valid_result
    ).eqNullSafe(True)
    return (
        responses_df.withColumn(
            "_parsed", parse_document("body", schemas.record(result=VariantType()))
        )
        .withColumns({"fetched_at": F.current_timestamp(), "is_answer": is_valid})
        .withColumns(
            {
                "item_count": F.when(F.col("is_answer"), item_count),
                "listed": total_count,
            }
        )
        .drop("_parsed")
    )


def _make_fetcher(fetch: Fetch) -> Callable:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each URL, buffering small responses and flushing large ones immediately."""
        for batch in batches:
            statuses, bodies, buffered_chars = [], [], 0
            for num_sent, request in enumerate(
                batch.select(["url", "attempt"]).to_pylist(), start=1
            ):
                try:
                    status, body = fetch(request["url"], request["attempt"])
                except Exception:
                    logging.getLogger(__name__).exception(
                        "No reply from %s", request["url"]
                    )
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
                buffered_chars += len(body or "")
                if buffered_chars >= _MAX_BUFFERED_CHARS or num_sent == len(batch):
                    responses = batch.slice(num_sent - len(bodies), len(bodies))
                    responses = responses.append_column(
                        "status", pa.array(statuses, pa.int32())
                    )
                    responses = responses.append_column(
                        "body", pa.array(bodies, pa.string())
                    )
                    yield responses.select(_REPLY_SCHEMA.names)
                    statuses, bodies, buffered_chars = [], [], 0

    return fetch_partition
