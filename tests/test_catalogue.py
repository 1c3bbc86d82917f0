"""Tests for the catalogue store and load options, with brute-force checks of ordering rules."""

import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from civitide.operators.catalogue import entities, resources, similarity, tags
from civitide.operators.catalogue.build import FULL_LOAD, CatalogueBuild, LoadOptions
from civitide.plans.catalogue import loads, reports
from civitide.plans.definitions import get_definition
from civitide.sinks.catalogue_store import CatalogueStore
from tests import samples
from tests.samples import CITY, PROVINCE, resource, visit
from tests.support import (
    assert_same_rows,
    frame,
    track_rows_shuffled,
    run_duckdb_query,
    to_sorted_tuples,
    utc,
    write_raw_layer,
)

REPLIES = samples.organization_replies(1, CITY) + samples.organization_replies(
    3, PROVINCE
)


def make_harvest_frames(spark, visits):
    return frame(spark, "portal_packages", visits), frame(
        spark, "portal_replies", REPLIES
    )


def test_copy_detection_matches_sequential_reference(spark):
    rng = random.Random(1)
    ids = [*"abcdefghijkl", "", None]

    def make_random_resource():
        flag = rng.choice(["true", "false", None])
        return resource(rng.choice(ids), rng.choice(ids[:-1]), datastore_active=flag)

    sites = [CITY, CITY, PROVINCE]
    visits = [
        visit(
            n,
            f"p{n}",
            *[make_random_resource() for _ in range(6)],
            site=rng.choice(sites),
        )
        for n in range(40)
    ]
    copies_by_parent, expected_flags = {}, []
    for package in visits:
        indexed = enumerate(package["resources"])
        for pos, entry in sorted(
            indexed, key=lambda pair: pair[1]["datastore_active"] != "true"
        ):
            parent = (package["site_name"], entry["datastore_resource_id"])
            is_copy = parent[1] != "" and parent in copies_by_parent
            expected_flags.append((package["seq_no"], pos, is_copy))
            if is_copy:
                copies_by_parent[parent].append(entry["id"])
            else:
                copies_by_parent[package["site_name"], entry["id"]] = []

    build = CatalogueBuild(*make_harvest_frames(spark, visits))
    assert to_sorted_tuples(
        build.resolved_resources, "seq_no", "resource_pos", "is_copy"
    ) == sorted(expected_flags)
    lists_df = resources.cached_resource_lists(build.cached_copies)
    expected = sorted(
        (*parent, copies) for parent, copies in copies_by_parent.items() if copies
    )
    assert (
        to_sorted_tuples(lists_df, "site_name", "parent_id", "cached_resources.ckan_id")
        == expected
    )


def test_cached_lists_from_linked_resources_match_full_computation(spark, tmp_path):
    rng = random.Random(3)
    ids = [*"abcdefghijklmnopqrstuvwx", "", None]

    def make_random_resource():
        parent_id = rng.choice(ids) if rng.random() < 0.7 else None
        url = rng.choice(["", None, *"uvwxyz"])
        file_format = rng.choice(["CSV", "", None])
        flag = rng.choice(["true", None])
        return resource(
            rng.choice(ids),
            parent_id,
            url=url,
            format=file_format,
            datastore_active=flag,
        )

    sites = [CITY, PROVINCE]
    visits = [
        visit(
            n,
            f"p{n}",
            *[make_random_resource() for _ in range(6)],
            site=rng.choice(sites),
        )
        for n in range(40)
    ]
    visits += [
        visit(40, "empty"),
        visit(41, "null", None),
        visit(42, "none") | {"resources": None},
    ]
    raw_dir = write_raw_layer(tmp_path, portal_packages=visits, portal_replies=REPLIES)
    expected = run_duckdb_query(raw_dir, get_definition("cached_resource_lists"))
    assert len(expected) > 10
    assert_same_rows(reports.cached_resource_lists(spark, raw_dir), expected)


def test_cached_lists_shuffle_unlinked_resources_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unlinked = [resource(f"alone {n}") for n in range(1000)]
    visits = [
        visit(1, "unlinked", *unlinked),
        visit(
            2,
            "repeated",
            resource("a"),
            resource("early", "a"),
            *[resource("a")] * 1000,
        ),
        visit(3, "copied", resource("late", "a")),
    ]
    raw_dir = write_raw_layer(tmp_path, portal_packages=visits, portal_replies=REPLIES)
    with track_rows_shuffled(session) as shuffle_counts:
        lists_df = reports.cached_resource_lists(session, raw_dir)
        assert to_sorted_tuples(lists_df, "parent_id", "cached_resources.ckan_id") == [
            ("a", ["late"])
        ]
    assert len(unlinked) <= sum(shuffle_counts) < 1.2 * len(unlinked)


def test_cached_lists_shuffle_unreferenced_copies_at_most_twice(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    copy_ids = [f"copy {n}" for n in range(1000)]
    visits = [
        visit(
            1,
            "copied",
            resource("a"),
            *[resource(copy_id, "a") for copy_id in copy_ids],
        )
    ]
    raw_dir = write_raw_layer(tmp_path, portal_packages=visits, portal_replies=REPLIES)
    with track_rows_shuffled(session) as shuffle_counts:
        lists_df = reports.cached_resource_lists(session, raw_dir)
        assert to_sorted_tuples(lists_df, "parent_id", "cached_resources.ckan_id") == [
            ("a", copy_ids)
        ]
    assert len(copy_ids) <= sum(shuffle_counts) < 2.2 * len(copy_ids)


def test_linked_resource_filter_preserves_chains_duplicates_and_null_ids(spark):
    chain = [resource("a"), resource("b", "a"), resource("c", "b"), resource("d", "c")]
    edge_cases = [
        resource(None, "a"),
        resource("self", "self"),
        resource("early", "z"),
        resource("z"),
    ]
    visits = [
        *[visit(1, "delivered twice", *chain)] * 2,
        visit(2, "odd", *edge_cases, resource("self", "self"), resource("", "")),
        visit(3, "of no portal", *chain) | {"site_name": None},
        visit(4, "of another portal", resource("e", "a"), site=PROVINCE),
    ]
    full_build, filtered_build = [
        CatalogueBuild(*make_harvest_frames(spark, visits)) for _ in range(2)
    ]
    filtered_build.keep_only_linked_resources()
    assert to_sorted_tuples(filtered_build.cached_copies) == to_sorted_tuples(
        full_build.cached_copies
    )
    lists_df = resources.cached_resource_lists(filtered_build.cached_copies)
    assert to_sorted_tuples(lists_df, "parent_id", "cached_resources.ckan_id") == [
        ("a", ["b", "b", None]),
        ("c", ["d", "d"]),
        ("self", ["self"]),
    ]


def test_similar_schemas_match_brute_force_jaccard(spark):
    rng = random.Random(2)
    templates = [rng.sample(range(40), size) for size in (1, 4, 5, 5, 10, 12, 20)]
    tables = {"empty": set()}
    for i in range(150):
        base_columns = [
            column for column in rng.choice(templates) if rng.random() > 0.08
        ]
        tables[f"t{i}"] = {f"c{n}" for n in base_columns + rng.sample(range(40), i % 2)}
    expected = [
        (a, b, len(tables[a] & tables[b]))
        for a, b in combinations(sorted(tables), 2)
        if tables[a]
        and Fraction(len(tables[a] & tables[b]), len(tables[a] | tables[b])) * 5 >= 4
    ]
    rows = [
        (name, [{"name": column.upper()} for column in tables[name]]) for name in tables
    ]
    schema = "qualified_name string, data_dictionary array<struct<name: string>>"
    result_df = similarity.find_similar_schemas(frame(spark, schema, rows))
    assert to_sorted_tuples(result_df.drop("similarity")) == expected


def test_load_options_override_default_rules(spark):
    visits = [
        visit(1, "tagged", topics="Bus, Rail", notes="one\ntwo/north"),
        visit(2, "bare", is_retired="true"),
        visit(3, "elsewhere", site=PROVINCE),
    ]
    options = replace(
        FULL_LOAD,
        portals=[CITY],
        tag_rules=tags.TagRules(trim_tags=True),
        always_classify=True,
        fix_newlines=True,
        dataset_paths={CITY: "d/"},
    )
    build = CatalogueBuild(*make_harvest_frames(spark, visits), options)
    assert to_sorted_tuples(build.packages, "name", "notes", "url") == [
        ("bare", None, "https://portal.example/d/bare/"),
        ("tagged", "one two/north", "https://portal.example/d/tagged/"),
    ]
    classifications = to_sorted_tuples(
        build.package_classifications, "left(qualified_name, 4)", "classification"
    )
    assert classifications == [("bare", "EXTERNAL"), ("bare", "RETIRED")] + [
        ("tagg", name) for name in ("ACTIVE", "EXTERNAL", "bus", "rail")
    ]


def test_upsert_actions(spark):
    existing_df = frame(
        spark, "qualified_name string, title string", [("a", "old"), ("b", "old")]
    )
    incoming_df = frame(spark, existing_df.schema, [("b", None), ("c", "new")])
    unmatched_rows = [("a", "old", None), ("c", "new", "CREATED")]
    updated_df = entities.upsert_entities(existing_df, incoming_df, update=True)
    assert to_sorted_tuples(updated_df) == [
        unmatched_rows[0],
        ("b", None, "UPDATED"),
        unmatched_rows[1],
    ]
    retrieved_df = entities.upsert_entities(existing_df, incoming_df, update=False)
    assert to_sorted_tuples(retrieved_df) == [
        unmatched_rows[0],
        ("b", "old", "RETRIEVED"),
        unmatched_rows[1],
    ]
    with pytest.raises(entities.MissingEntityError, match="'c'"):
        entities.upsert_entities(existing_df, incoming_df, update=True, create=False)


def test_refresh_upserts_later_harvest_into_earlier(spark, data_dir, tmp_path):
    visits = run_duckdb_query(data_dir, "FROM portal_packages")
    replies = run_duckdb_query(data_dir, "FROM portal_replies")

    def load_harvest(name: str, is_later: bool) -> dict:
        harvest = [
            row
            for row in visits
            if (row["fetched_at"] >= utc("2024-01-12")) == is_later
        ]
        raw_dir = write_raw_layer(
            tmp_path / name, portal_packages=harvest, portal_replies=replies
        )
        rows = run_duckdb_query(raw_dir, get_definition("catalogue_load"))
        return {(row["entity_type"], row["qualified_name"]): row for row in rows}

    earlier = load_harvest("earlier", False)
    later = load_harvest("later", True)

    def get_expected_action(key: tuple) -> str | None:
        if key[0] in (entities.SITE, entities.ORGANIZATION):
            return "RETRIEVED"
        return ("UPDATED" if key in earlier else "CREATED") if key in later else None

    expected = [
        row | {"action": get_expected_action(key)}
        for key, row in (earlier | later).items()
    ]
    assert {row["action"] for row in expected} == {
        "CREATED",
        "UPDATED",
        "RETRIEVED",
        None,
    }
    assert_same_rows(loads.catalogue_refresh(spark, data_dir), expected)


def test_trial_load_limits_visits_per_site_and_keeps_earliest_version(
    spark, data_dir, tmp_path
):
    limit_clause = (
        "QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY seq_no) <= 165"
    )
    raw_dir = write_raw_layer(
        tmp_path,
        portal_packages=run_duckdb_query(
            data_dir, f"FROM portal_packages {limit_clause}"
        ),
        portal_replies=run_duckdb_query(data_dir, "FROM portal_replies"),
    )
    expected = run_duckdb_query(
        raw_dir, get_definition("catalogue_load").replace(" DESC) = 1", ") = 1")
    )
    owners = {row["qualified_name"]: row["owner"] for row in expected}
    for row in expected:
        if row["entity_type"].endswith("resource"):
            row["owner"] = owners[row["parent_qualified_name"]]
    assert_same_rows(
        loads.catalogue_trial_load(spark, data_dir, package_limit=165), expected
    )


def test_stored_tables_match_report_definitions(spark, data_dir, tmp_path):
    loads.catalogue_load(spark, data_dir, tmp_path)
    store = CatalogueStore(spark, tmp_path)
    datastore_df = store.table(entities.DATASTORE_RESOURCE)
    tables_by_report = {
        "entity_edges": store.table("edges"),
        "tag_vocabulary": store.table("vocabulary"),
        "catalogue_rejects": store.table("rejects"),
        "catalogue_load_counts": store.table("counts"),
        "package_classifications": store.table("package_classifications"),
        "resource_classifications": store.table("resource_classifications"),
        "cached_resource_lists": resources.cached_resource_lists(
            store.table("cached_copies")
        ),
        "data_dictionaries": datastore_df.select(
            "qualified_name", "ckan_id", "data_dictionary"
        ),
    }
    for name, df in tables_by_report.items():
        assert_same_rows(df, run_duckdb_query(data_dir, get_definition(name)))


def test_trial_load_keeps_first_visits_and_survives_failed_load(spark, tmp_path):
    datastore_resource = resource("d", datastore_active="true")
    visits = [
        visit(1, "rejected", org="unknown"),
        visit(
            40_000,
            "p",
            datastore_resource,
            resource("copy", "d"),
            owner_email="first",
            topics="bus",
        ),
        visit(90_000, "p", resource("added"), owner_email="second", topics="rail"),
        visit(90_001, "over-the-limit"),
        visit(90_002, "other-portal", site=PROVINCE),
    ]
    store = CatalogueStore(spark, tmp_path)
    trial_options = LoadOptions(package_limit=3)

    def read_store_state() -> list:
        entities_df = entities.union_entities(
            store.entities(), "name", "owner", "ckan_id"
        )
        resources_df = store.resources_with_copies(entities.DATASTORE_RESOURCE)
        return [
            to_sorted_tuples(
                entities_df.filter("ckan_id IS NOT NULL"), "name", "owner"
            ),
            to_sorted_tuples(resources_df, "cached_resources.ckan_id"),
            to_sorted_tuples(store.table("package_classifications"), "classification"),
        ]

    expected = [
        [("file added", "first"), ("file d", "first"), ("other-portal", "data-steward")]
        + [("p", "first")],
        [(["copy"],)],
        [("ACTIVE",), ("EXTERNAL",), ("bus",)],
    ]
    store.load(*make_harvest_frames(spark, visits), trial_options)
    packages_df, replies_df = make_harvest_frames(spark, visits[1:3])
    with pytest.raises(Exception, match="stopped halfway"):
        failing_df = replies_df.withColumn(
            "body", F.raise_error("stopped halfway").cast("string")
        )
        store.load(packages_df, failing_df, FULL_LOAD)
    assert read_store_state() == expected

    store.load(
        packages_df.withColumn("topics", F.lit("rail")), replies_df, trial_options
    )
    assert read_store_state() == expected


def test_skipping_packages_stores_only_sites_and_organizations(spark, tmp_path):
    packages_df, replies_df = make_harvest_frames(spark, [visit(1, "p")])
    unanswered_df = frame(
        spark, "portal_replies", [samples.reply(9, "organization_list", None, ["mute"])]
    )
    store = CatalogueStore(spark, tmp_path)
    store.load(
        packages_df, replies_df.union(unanswered_df), LoadOptions(skip_packages=True)
    )
    assert list(store.entities()) == [entities.SITE, entities.ORGANIZATION]
    assert to_sorted_tuples(store.table("unanswered_organizations")) == [(CITY, "mute")]
