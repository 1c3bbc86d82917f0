"""Test harvesting against mock portals, without network access."""

import json
from collections import Counter
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pyarrow as pa
import pytest

from civitide.plans.catalogue.reports import data_dictionaries
from civitide.plans.intake import harvest_portals
from civitide.sources import portals
from civitide.sources.portals import Harvest, IncompleteHarvestError, Portal, http_get
from tests import samples
from tests.support import frame, to_sorted_tuples

PACKAGE_COUNTS = {"big": 7, "capped": 3, "empty": 0}
PORTALS = [
    Portal(name, f"https://{name}/api/", "https://site/", "https://web/")
    for name in PACKAGE_COUNTS
]


def make_logging_fetch(log_dir, broken=()):
    """Return a mock fetch function that logs each request to a file in ``log_dir``.

    Response bodies are truncated for URLs that end with ``broken``.
    """
    log_dir.mkdir()

    def fetch(url: str, attempt: int):
        (log_dir / uuid4().hex).write_text(url)
        parsed_url = urlsplit(url)
        params = dict(parse_qsl(parsed_url.query))
        if parsed_url.path.endswith("package_search"):
            offset = int(params["start"])
            size = PACKAGE_COUNTS[parsed_url.netloc]
            page_size = 1 if parsed_url.netloc == "capped" else int(params["rows"])
            resource = {
                "id": "r & d",
                "name": "rows",
                "url": "u",
                "datastore_active": True,
            }
            packages = [
                {"id": f"id{n}", "name": f"p{n}", "organization": {"name": "parks"}}
                | ({"resources": [resource]} if n == 5 else {})
                for n in range(offset, min(offset + page_size, size))
            ]
            result = {"count": size, "results": packages}
        elif parsed_url.path.endswith("organization_list"):
            result = ["parks", "gone"]
        elif params["id"] == "gone":
            return 404, None
        else:
            result = {"name": params["id"], "fields": [{"id": params["id"]}]}
        body = json.dumps({"result": result})
        return 200, body[:-2] if url.endswith(broken) else body

    return fetch


def calls(log_dir) -> Counter:
    return Counter(file.read_text() for file in log_dir.iterdir())


def test_restart_fetches_only_missing_pages(spark, tmp_path):
    def make_harvest(fetch):
        landing_dir = tmp_path / "landing"
        return Harvest(
            spark, PORTALS, landing_dir, fetch, page_size=3, connections=2, attempts=2
        )

    failing_url = "https://big/api/package_search?rows=3&start=3"
    with pytest.raises(IncompleteHarvestError):
        make_harvest(
            make_logging_fetch(tmp_path / "first", broken=failing_url)
        ).packages()
    assert calls(tmp_path / "first").most_common(2)[0] == (failing_url, 2)
    assert sum(calls(tmp_path / "first").values()) == 3 + 3 + 1 + 1

    packages_df = make_harvest(make_logging_fetch(tmp_path / "second")).packages()
    expected = [
        (site, n, f"p{n}") for site, size in PACKAGE_COUNTS.items() for n in range(size)
    ]
    assert to_sorted_tuples(packages_df, "site_name", "package_pos", "name") == expected
    assert calls(tmp_path / "second") == {failing_url: 1}


def make_faulty_fetch(log_dir, size: int, inject_fault):
    """Return a mock fetch function that serves ``size`` packages in pages of 3.

    Each response body is passed through ``inject_fault`` before it is returned.
    """
    log_dir.mkdir()

    def fetch(url: str, attempt: int):
        offset = int(url.rpartition("=")[2])
        (log_dir / uuid4().hex).write_text(str(offset))
        packages = [{"name": f"p{n}"} for n in range(offset, min(offset + 3, size))]
        return 200, json.dumps(
            inject_fault(offset, {"result": {"count": size, "results": packages}})
        )

    return fetch


def names(
    spark, tmp_path, run_name: str, inject_fault, size: int = 9, **options
) -> list[tuple]:
    fetch = make_faulty_fetch(tmp_path / run_name, size, inject_fault)
    options |= {"page_size": 3, "connections": 1, "attempts": 1}
    harvest = Harvest(spark, PORTALS[:1], tmp_path / "landing", fetch, **options)
    return to_sorted_tuples(harvest.packages(), "package_pos", "name")


def test_fetches_packages_missing_from_partial_page(spark, tmp_path):
    def truncate_page(offset: int, body: dict) -> dict:
        if offset == 3:
            del body["result"]["results"][1:]
        return body

    assert names(spark, tmp_path, "calls", truncate_page) == [
        (n, f"p{n}") for n in range(9)
    ]
    assert sorted(calls(tmp_path / "calls").elements()) == ["0", "3", "4", "6"]


def test_response_without_packages_counts_as_failure(spark, tmp_path):
    with pytest.raises(IncompleteHarvestError):
        names(
            spark,
            tmp_path,
            "first",
            lambda offset, body: {"success": False} if offset == 3 else body,
        )
    assert len(names(spark, tmp_path, "second", lambda offset, body: body)) == 9
    assert calls(tmp_path / "second") == {"3": 1}


def test_killed_harvest_loses_only_uncommitted_pages(spark, tmp_path):
    def exit_on_last_page(offset: int, body: dict) -> dict:
        if len(list((tmp_path / "first").iterdir())) == 10:
            raise SystemExit("killed")
        return body

    with pytest.raises(Exception, match="killed"):
        names(spark, tmp_path, "first", exit_on_last_page, size=30, pages_per_commit=2)
    assert (
        len(names(spark, tmp_path, "second", lambda offset, body: body, size=30)) == 30
    )
    assert 1 <= sum(calls(tmp_path / "second").values()) <= 4


def test_retries_requests_and_preserves_attempt_count_across_restarts(spark, tmp_path):
    def run_harvest(run_name: str, max_attempts: int) -> list[tuple]:
        logging_fetch = make_logging_fetch(tmp_path / run_name)

        def fetch(url: str, attempt: int):
            response = logging_fetch(url, attempt)
            if url.endswith("parks") and attempt == 1:
                raise TimeoutError
            return response

        harvest = Harvest(
            spark, PORTALS[:1], tmp_path / "landing", fetch, attempts=max_attempts
        )
        package = samples.visit(
            1, "p", samples.resource("t", datastore_active="true"), site="big"
        )
        responses_df = harvest.details(frame(spark, "portal_packages", [package]))
        return to_sorted_tuples(
            responses_df, "argument", "attempt", "status", "is_answer", "item_count"
        )

    first_run = run_harvest("first", max_attempts=2)
    assert first_run == [
        *[
            (None, 1, 200, True, 2),
            ("gone", 1, 404, False, None),
            ("gone", 2, 404, False, None),
        ],
        *[
            ("parks", 1, None, False, None),
            ("parks", 2, 200, True, None),
            ("t", 1, 200, True, 1),
        ],
    ]
    assert set(run_harvest("second", max_attempts=3)) - set(first_run) == {
        ("gone", 3, 404, False, None)
    }
    assert calls(tmp_path / "second") == {
        "https://big/api/organization_show?id=gone": 1
    }


def test_catalogue_reads_harvest_output_as_raw_layer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(portals, "http_get", make_logging_fetch(tmp_path / "calls"))
    config_path = tmp_path / "portals.json"
    config_path.write_text(json.dumps([PORTALS[0]._asdict()]))

    ((*counts, data_dir),) = to_sorted_tuples(
        harvest_portals(spark, config_path, tmp_path / "landing", 2)
    )
    assert counts == ["big", 7, 1]
    retried_urls = {
        url: count for url, count in calls(tmp_path / "calls").items() if count > 1
    }
    assert retried_urls == {"https://big/api/organization_show?id=gone": 3}
    dictionaries_df = data_dictionaries(spark, data_dir)
    assert to_sorted_tuples(
        dictionaries_df, "qualified_name", "data_dictionary.name"
    ) == [("rows.p5.parks.big", ["r & d"])]


def test_http_get_does_not_raise_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent").as_uri()) == (None, None)


def test_large_harvest_increases_batch_size_to_limit_commits(spark, tmp_path):
    packages = names(
        spark, tmp_path, "calls", lambda offset, body: body, size=54, pages_per_commit=1
    )
    assert packages == [(n, f"p{n}") for n in range(54)]
    assert set(calls(tmp_path / "calls").values()) == {1}
    assert len(list((tmp_path / "landing" / "package_search").iterdir())) == 1 + 9


def test_fetcher_buffers_small_responses_and_flushes_on_large_response():
    bodies = {"a": "{}", "b": None, "page": " " * 2**20, "c": "[]", "d": ""}
    request_columns = dict.fromkeys(
        [*Portal._fields, "endpoint", "argument", "url"], list(bodies)
    )
    fetcher = portals._make_fetcher(lambda url, attempt: (200, bodies[url]))
    batches = list(
        fetcher([pa.record_batch(request_columns | {"attempt": [1] * len(bodies)})])
    )
    assert [batch["argument"].to_pylist() for batch in batches] == [
        ["a", "b", "page"],
        ["c", "d"],
    ]
    assert pa.Table.from_batches(batches)["body"].to_pylist() == list(bodies.values())
