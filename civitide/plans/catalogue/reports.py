"""Catalogue reports and searches, computed directly from a harvest without a stored catalogue."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civitide.defaults import AS_OF
from civitide.operators.catalogue import (
    discovery,
    entities,
    health,
    packages,
    resources,
    similarity,
    tags,
    topic_model,
)
from civitide.operators.catalogue.build import CatalogueBuild
from civitide.plans import inputs
from civitide.scratch import materialize
from civitide.sinks.snapshots import SnapshotStore
from civitide.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

SEARCH_QUERIES = ("bus ridership", "hospitals testing", "annual budget audits")


def keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provincial portal's frequent English keywords with their counts."""
    return tags.count_frequent_keywords(read_table(spark, data_dir, "portal_packages"))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed tags: city portal topics and frequent provincial portal keywords."""
    return tags.tag_vocabulary(read_table(spark, data_dir, "portal_packages"))


def package_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packages from all portals with a stable name, owner, URL and publication time."""
    return _build_catalogue(spark, data_dir).packages.select(*packages.ATTRIBUTES)


def package_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's cleaned free-text fields and raw description."""
    return _build_catalogue(spark, data_dir).packages.select(
        "qualified_name", *packages.TEXT_ATTRIBUTES
    )


def license_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one license entity per portal and license ID."""
    return _build_catalogue(spark, data_dir).licenses


def resource_cache_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each resource as an entity or a cached copy of another resource."""
    id_columns = ["seq_no", "resource_pos", "site_name", "resource_id"]
    resolved_df = _build_catalogue(spark, data_dir).resolved_resources
    return resolved_df.select(*id_columns, "is_datastore", "is_copy", "parent_id")


def resource_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and datastore resources of every package."""
    return _build_catalogue(spark, data_dir).resources


def cached_resource_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent resource with an ordered list of its cached copies."""
    build = _build_catalogue(spark, data_dir)
    build.keep_only_linked_resources()
    return resources.cached_resource_lists(build.cached_copies)


def data_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, descriptions and types of each datastore resource."""
    datastore_df = _build_catalogue(spark, data_dir).datastore_resources
    return datastore_df.select("qualified_name", "ckan_id", "data_dictionary")


def package_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's classifications: its status, the external label and its allowed tags."""
    return _build_catalogue(spark, data_dir).package_classifications


def resource_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each package's classifications to its resources."""
    build = _build_catalogue(spark, data_dir)
    return tags.propagate_classifications(
        build.resources, build.package_classifications
    )


def entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph edges between sites, organizations, packages, resources and licenses."""
    return entities.edges(_build_catalogue(spark, data_dir).entities)


def entity_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that are missing an attribute required by their type."""
    return entities.find_missing_attributes(_build_catalogue(spark, data_dir).entities)


def catalogue_rejects(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write and return the packages and resources rejected by a load, with rejection reasons."""
    report_store = SnapshotStore(spark, inputs.resolve_store_path(spark, store))
    return report_store.write({"rejects": _build_catalogue(spark, data_dir).rejects})[
        "rejects"
    ]


def catalogue_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packages and resources loaded from each portal."""
    return _build_catalogue(spark, data_dir).counts


def portal_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed and unanswered API requests for each portal."""
    return health.summarize_endpoint_health(
        read_table(spark, data_dir, "portal_replies")
    )


def resource_pointer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that reference a source resource but could not be resolved as its copies."""
    return health.find_invalid_source_references(
        _build_catalogue(spark, data_dir).resolved_resources
    )


def catalogue_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets for every combination of portal, topic and file format."""
    build = _build_catalogue(spark, data_dir)
    return discovery.count_facets(
        build.packages, build.package_classifications, build.resources
    )


def catalogue_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = SEARCH_QUERIES,
    top: int = 20,
) -> DataFrame:
    """Return the most relevant datasets across all portals for each keyword query."""
    return discovery.search(_build_catalogue(spark, data_dir).packages, searches, top)


def stale_datasets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find active datasets that have not been updated within their declared refresh interval."""
    build = _build_catalogue(spark, data_dir)
    return discovery.find_stale_datasets(build.packages, build.resources, as_of)


def similar_datastore_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datastore tables with similar schemas, within and across portals."""
    return similarity.find_similar_schemas(
        _build_catalogue(spark, data_dir).datastore_resources
    )


def package_topic_model(
    spark: SparkSession,
    data_dir: str,
    test_from: str = "2022",
    store: str | None = None,
) -> DataFrame:
    """Train a topic model on the city portal's datasets and suggest a topic for every dataset.

    Test accuracy and the majority-class baseline are logged and written to ``evaluation``.
    """
    deduplicated_df = _build_catalogue(spark, data_dir).winning_visits
    suggestions_df = materialize(topic_model.suggest_topics(deduplicated_df, test_from))
    report_store = SnapshotStore(spark, inputs.resolve_store_path(spark, store))
    snapshot = report_store.write(
        {"evaluation": topic_model.evaluate_suggestions(suggestions_df)}
    )
    log.info(
        "Topic suggestions from %s on: %s",
        test_from,
        snapshot["evaluation"].first().asDict(),
    )
    return suggestions_df


def _build_catalogue(spark: SparkSession, data_dir: str) -> CatalogueBuild:
    return CatalogueBuild(
        *read_tables(spark, data_dir, "portal_packages", "portal_replies")
    )
