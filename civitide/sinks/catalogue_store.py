"""Parquet storage for the catalogue."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.operators.catalogue import entities, organizations, resources, tags
from civitide.operators.catalogue.build import CatalogueBuild, LoadOptions
from civitide.operators.joins import lookup
from civitide.scratch import save_table
from civitide.session import run_concurrently
from civitide.sinks.commits import CommitLog

_RESOURCE_TYPES = (entities.FILE_RESOURCE, entities.DATASTORE_RESOURCE)

# A load that skips packages writes only these tables, and its commit is labelled accordingly.
_ORGANIZATION_TABLES = (
    entities.SITE,
    entities.ORGANIZATION,
    "unanswered_organizations",
)
_ORGANIZATIONS_ONLY = "organizations"
_WHOLE = "whole"


class CatalogueStore:
    """Stores one Parquet table per entity type, named after the type, plus auxiliary tables:

    * ``edges``, ``package_classifications``, ``resource_classifications`` and ``vocabulary``;
    * ``cached_copies``, one row per copy, as a resource can have too many to nest in one row;
    * ``rejects``, ``unanswered_organizations`` and ``counts``, which describe the last load.

    A load commits all its tables atomically. If it fails, readers still see the previous catalogue
    and the load can safely be rerun. Entities are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._commits = CommitLog(spark, root)

    def load(
        self,
        visits_df: DataFrame,
        responses_df: DataFrame,
        options: LoadOptions = LoadOptions(),
    ) -> None:
        """Upsert harvested metadata, recording this load's ``action`` on every entity row."""
        build = CatalogueBuild(visits_df, responses_df, options)
        with self._commits.write(
            _ORGANIZATIONS_ONLY if options.skip_packages else _WHOLE
        ) as path:
            _LoadWriter(self, build, path).run()
        prior_commits = self._commits.all()[:-1]
        self._commits.retire(
            c for c in prior_commits if c.label != _WHOLE or not options.skip_packages
        )

    def table(self, name: str) -> DataFrame | None:
        """Return the current version of a table, or None if no load has written it yet."""
        for commit in reversed(self._commits.all()):
            if commit.label == _WHOLE or name in _ORGANIZATION_TABLES:
                return self.spark.read.parquet(f"{commit.path}/{name}")
        return None

    def entities(self) -> entities.Entities:
        """Return the loaded entity tables, keyed by entity type."""
        tables = run_concurrently(
            self.spark, [partial(self.table, name) for name in entities.ENTITY_TYPES]
        )
        return {
            name: table
            for name, table in zip(entities.ENTITY_TYPES, tables)
            if table is not None
        }

    def resources_with_copies(self, entity_type: str) -> DataFrame:
        """Return the resources of one type, each with its ``cached_resources`` array."""
        copies_df = resources.cached_resource_lists(
            self.table("cached_copies")
        ).selectExpr(
            "site_name AS ckan_site_name", "parent_id AS ckan_id", "cached_resources"
        )
        joined_df = self.table(entity_type).join(
            copies_df, ["ckan_site_name", "ckan_id"], "left"
        )
        return joined_df.withColumn(
            "cached_resources", F.coalesce("cached_resources", F.array())
        )


class _LoadWriter:
    """Writes a load's tables to its uncommitted directory, running independent writes concurrently."""

    def __init__(self, store: CatalogueStore, build: CatalogueBuild, folder: str):
        self.store = store
        self.build = build
        self.folder = folder
        self.saved: dict[str, DataFrame] = {}

    def run(self) -> None:
        build = self.build
        unanswered_df = organizations.unanswered_organizations(build.replies)
        self._together(
            lambda: self._upsert(entities.SITE, build.sites, update=False),
            lambda: self._upsert(
                entities.ORGANIZATION, build.organizations, update=False
            ),
            lambda: self._save("unanswered_organizations", unanswered_df),
        )
        if build.options.skip_packages:
            return
        self._together(
            lambda: self._upsert(
                entities.PACKAGE, build.packages, build.options.update
            ),
            lambda: self._upsert(
                entities.LICENSE, build.licenses, build.options.update
            ),
            lambda: self._save("rejects", build.rejects),
            self._save_vocabulary,
            build.keep_resolved_resources,
        )
        self._together(
            self._upsert_resources,
            self._save_package_classifications,
            lambda: self._save("counts", build.counts),
        )
        self._together(
            lambda: self._save("edges", entities.edges(self.saved)),
            self._save_resource_classifications,
            self._save_cached_copies,
        )

    def _together(self, *steps: Callable[[], None]) -> None:
        run_concurrently(self.store.spark, steps)

    def _save(self, name: str, df: DataFrame) -> None:
        self.saved[name] = save_table(df, f"{self.folder}/{name}")

    def _upsert(self, entity_type: str, incoming_df: DataFrame, update: bool) -> None:
        existing_df = self.store.table(entity_type)
        create = self.build.options.create
        self._save(
            entity_type,
            entities.upsert_entities(existing_df, incoming_df, update, create),
        )

    def _upsert_resources(self) -> None:
        incoming_df = self.build.resources
        update = self.build.options.update
        if not update:
            owners_df = self.saved[entities.PACKAGE].selectExpr(
                "qualified_name AS package_qualified_name", "owner"
            )
            with_owner_df = incoming_df.drop("owner").join(
                owners_df, "package_qualified_name"
            )
            incoming_df = with_owner_df.select(*incoming_df.columns)
        by_type = self.build.by_resource_type(incoming_df)
        self._together(
            *[partial(self._upsert, *entry, update) for entry in by_type.items()]
        )

    def _save_vocabulary(self) -> None:
        """Merge new tags into the vocabulary. Old tags are kept, as stored packages may use them."""
        vocabulary_df = self.build.vocabulary
        existing_df = self.store.table("vocabulary")
        if existing_df is not None:
            source_flags = [
                F.bool_or(name).alias(name) for name in ("from_topics", "from_keywords")
            ]
            vocabulary_df = (
                vocabulary_df.unionByName(existing_df).groupBy("tag").agg(*source_flags)
            )
        self._save("vocabulary", vocabulary_df)

    def _save_package_classifications(self) -> None:
        incoming_df = self.build.classify_packages(self.saved["vocabulary"])
        upserted_df = _filter_created_or_updated(self.saved[entities.PACKAGE])
        self._save_details(
            "package_classifications", incoming_df, upserted_df, ["qualified_name"]
        )

    def _save_resource_classifications(self) -> None:
        classifications_df = self.saved["package_classifications"]
        inherited_df = tags.propagate_classifications(
            self._all_resources(), classifications_df
        )
        self._save("resource_classifications", inherited_df)

    def _save_cached_copies(self) -> None:
        upserted_df = _filter_created_or_updated(self._all_resources()).selectExpr(
            "ckan_site_name AS site_name", "ckan_id AS parent_id"
        )
        self._save_details(
            "cached_copies", self.build.cached_copies, upserted_df, resources.PARENT_KEY
        )

    def _save_details(
        self, name: str, incoming_df: DataFrame, upserted_df: DataFrame, keys: list[str]
    ) -> None:
        """Replace the child rows of created or updated entities, leaving all others unchanged."""
        parent_keys_df = upserted_df.select(*keys).distinct()
        df = lookup(incoming_df, parent_keys_df, keys, "left_semi")
        existing_df = self.store.table(name)
        if existing_df is not None:
            df = df.unionByName(lookup(existing_df, parent_keys_df, keys, "left_anti"))
        self._save(name, df)

    def _all_resources(self) -> DataFrame:
        file_df, datastore_df = (
            self.saved[entity_type] for entity_type in _RESOURCE_TYPES
        )
        return file_df.unionByName(datastore_df.select(*file_df.columns))


def _filter_created_or_updated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("action").isin(entities.CREATED, entities.UPDATED))
