"""Plans that load harvested portal data into the catalogue store."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import OWNER
from civitide.functions.times import timestamp_literal
from civitide.operators.catalogue.build import FULL_LOAD, LoadOptions
from civitide.operators.catalogue.entities import union_entities
from civitide.plans import inputs
from civitide.sinks.catalogue_store import CatalogueStore
from civitide.sources.tables import read_tables

log = logging.getLogger(__name__)

_HARVEST_TABLES = ("portal_packages", "portal_replies")
_SUMMARY_COLUMNS = (
    "name",
    "ckan_site_name",
    "ckan_id",
    "owner",
    "description",
    "parent_qualified_name",
)


def catalogue_load(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    portals: Sequence[str] | None = None,
    owner: str = OWNER,
    package_limit: int | None = None,
    update: bool = True,
    skip_packages: bool = False,
) -> DataFrame:
    """Load the portals into a single catalogue store and return all of its entities.

    Edges, classifications, the vocabulary, rejects and counts are stored alongside the entities.
    """
    options = LoadOptions(
        portals, owner, package_limit, update, skip_packages=skip_packages
    )
    return union_entities(
        _load_catalogue(spark, data_dir, store, options).entities(), *_SUMMARY_COLUMNS
    )


def catalogue_trial_load(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    package_limit: int | None = LoadOptions.package_limit,
) -> DataFrame:
    """Load each portal's first ``package_limit`` packages without updating existing entities."""
    return catalogue_load(
        spark, data_dir, store, package_limit=package_limit, update=False
    )


def catalogue_organizations_load(
    spark: SparkSession, data_dir: str, store: str | None = None, owner: str = OWNER
) -> DataFrame:
    """Load only the portals and their organizations."""
    catalogue = _load_catalogue(
        spark, data_dir, store, LoadOptions(owner=owner, skip_packages=True)
    )
    common_cols = [name for name in _SUMMARY_COLUMNS if name != "ckan_id"]
    extra_cols = [
        "api_url",
        "site_url",
        "portal_url",
        "title",
        "approval_status",
        "state",
    ]
    return union_entities(catalogue.entities(), *common_cols, *extra_cols)


def catalogue_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff: datetime = datetime(2024, 1, 12, tzinfo=timezone.utc),
    update: bool = True,
    create: bool = True,
) -> DataFrame:
    """Load two harvests split at ``cutoff`` and return the second load's action on each entity.

    If ``update`` is false, the second load retrieves existing entities without modifying them. If
    ``create`` is false, it fails on any new entity and leaves the existing catalogue unchanged.
    """
    packages, responses = read_tables(spark, data_dir, *_HARVEST_TABLES)
    catalogue = CatalogueStore(spark, inputs.resolve_store_path(spark, store))
    is_refresh_batch = F.col("fetched_at") >= timestamp_literal(cutoff)
    catalogue.load(packages.filter(~is_refresh_batch), responses, FULL_LOAD)
    options = replace(FULL_LOAD, update=update, create=create)
    catalogue.load(packages.filter(is_refresh_batch), responses, options)
    return union_entities(catalogue.entities(), *_SUMMARY_COLUMNS, "action")


def _load_catalogue(
    spark: SparkSession, data_dir: str, store: str | None, options: LoadOptions
) -> CatalogueStore:
    catalogue = CatalogueStore(spark, inputs.resolve_store_path(spark, store))
    catalogue.load(*read_tables(spark, data_dir, *_HARVEST_TABLES), options)
    if log.isEnabledFor(logging.INFO):
        missing_response_count = catalogue.table("unanswered_organizations").count()
        log.info("Listed organizations without an answer: %d", missing_response_count)
        if not options.skip_packages:
            for portal_counts in catalogue.table("counts").toLocalIterator():
                log.info("Loaded %s", portal_counts.asDict())
    return catalogue
