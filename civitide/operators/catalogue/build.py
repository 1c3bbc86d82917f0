"""Build the catalogue tables from a single harvest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.defaults import OWNER
from civitide.operators.catalogue import (
    entities,
    organizations,
    packages,
    resources,
    tags,
)
from civitide.scratch import materialize


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading a harvest. Defaults to a limited trial run; see :data:`FULL_LOAD`."""

    # Site names to load, or None for all. The vocabulary is always built from all portals.
    portals: Sequence[str] | None = None
    owner: str = OWNER
    # Maximum number of packages per portal, in listing order; 0 or None for no limit.
    package_limit: int | None = 1000
    # Whether to overwrite existing packages, licenses and resources.
    update: bool = False
    # Whether to create missing entities; if False, a missing entity raises an error.
    create: bool = True
    # Whether to load only sites and organizations.
    skip_packages: bool = False
    tag_rules: tags.TagRules = tags.TagRules()
    always_classify: bool = False
    fix_newlines: bool = False
    dataset_paths: Mapping[str, str] = field(default_factory=dict)


FULL_LOAD = LoadOptions(package_limit=None, update=True)


class CatalogueBuild:
    """Catalogue tables derived from a harvest's ``visits`` and ``replies``.

    Each table is built lazily on first access, so unused tables are never computed.
    """

    def __init__(
        self, visits: DataFrame, replies: DataFrame, options: LoadOptions = FULL_LOAD
    ):
        self.options = options
        self._all_visits = visits
        if options.portals is not None:
            portal_filter = F.col("site_name").isin(list(options.portals))
            visits = visits.filter(portal_filter)
            replies = replies.filter(portal_filter)
        if options.skip_packages:
            visits = visits.filter("false")
        self.visits = packages.limit_visits_per_portal(visits, options.package_limit)
        self.replies = replies

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The allowed tags, built from all visits regardless of package limit or portal filter."""
        return tags.tag_vocabulary(self._all_visits, self.options.tag_rules)

    @cached_property
    def sites(self) -> DataFrame:
        """The site entities."""
        return organizations.build_site_entities(self.replies, self.options.owner)

    @cached_property
    def organizations(self) -> DataFrame:
        """The organization entities, materialized so Spark can decide whether to broadcast them."""
        return materialize(
            organizations.build_organization_entities(self.replies, self.options.owner)
        )

    @cached_property
    def judged_visits(self) -> DataFrame:
        """All visits with their derived names and rejection reason (null if valid)."""
        return packages.validate_visits(
            self.visits, self.organizations, self.options.owner
        )

    @cached_property
    def accepted_visits(self) -> DataFrame:
        """The valid visits, before deduplication."""
        return self.judged_visits.filter("reason IS NULL")

    @cached_property
    def winning_visits(self) -> DataFrame:
        """The valid visits, deduplicated to one per package entity."""
        return entities.one_per_name(
            self.accepted_visits, "seq_no", self.options.update
        )

    @cached_property
    def packages(self) -> DataFrame:
        """The package entities."""
        return packages.package_entities(
            self.winning_visits, self.options.fix_newlines, self.options.dataset_paths
        )

    @cached_property
    def licenses(self) -> DataFrame:
        """The license entities."""
        return packages.build_license_entities(
            self.accepted_visits, self.options.update
        )

    @cached_property
    def package_classifications(self) -> DataFrame:
        """The package classifications based on this harvest's vocabulary."""
        return self.classify_packages(self.vocabulary)

    def classify_packages(self, vocabulary: DataFrame) -> DataFrame:
        """Classify packages using the given vocabulary, such as a larger stored one."""
        rules = self.options.tag_rules
        always_classify = self.options.always_classify
        return tags.package_classifications(
            self.winning_visits, vocabulary, rules, always_classify
        )

    @cached_property
    def judged_resources(self) -> DataFrame:
        """All resources from accepted visits, with their rejection reason (null if valid)."""
        return resources.validate_resources(self.accepted_visits)

    def keep_only_linked_resources(self) -> None:
        """Prune resources that do not affect cached copies, for callers that only need copies."""
        linked = materialize(resources.select_linked_resources(self.judged_resources))
        self.judged_resources = materialize(resources.find_candidate_parents(linked))
        self.cached_copies = resources.cached_copies(self.resolved_resources, linked)

    @cached_property
    def resolved_resources(self) -> DataFrame:
        """The valid resources, each flagged as an original or a copy."""
        return resources.resolve_copies(self.judged_resources.filter("reason IS NULL"))

    def keep_resolved_resources(self) -> None:
        """Materialize the resolved resources for reuse across several derived tables."""
        self.resolved_resources = materialize(self.resolved_resources)

    @cached_property
    def resources(self) -> DataFrame:
        """The file and datastore resource entities."""
        return resources.build_resource_entities(
            self.resolved_resources, self.options.update
        )

    @cached_property
    def cached_copies(self) -> DataFrame:
        """One row per cached copy listed under its parent resource."""
        return resources.cached_copies(self.resolved_resources)

    @cached_property
    def datastore_resources(self) -> DataFrame:
        """The datastore entities with their data dictionaries."""
        return self.by_resource_type(self.resources)[entities.DATASTORE_RESOURCE]

    @cached_property
    def entities(self) -> entities.Entities:
        """One table per entity type."""
        return {
            entities.SITE: self.sites,
            entities.ORGANIZATION: self.organizations,
            entities.PACKAGE: self.packages,
            entities.LICENSE: self.licenses,
            **self.by_resource_type(materialize(self.resources)),
        }

    def by_resource_type(self, resources_df: DataFrame) -> dict[str, DataFrame]:
        """Split resource entities by type and add data dictionaries to the datastore tables."""
        return {
            entities.FILE_RESOURCE: resources_df.filter("NOT datastore_active"),
            entities.DATASTORE_RESOURCE: resources.with_data_dictionaries(
                resources_df.filter("datastore_active"),
                self.replies,
                self.options.fix_newlines,
            ),
        }

    @cached_property
    def rejects(self) -> DataFrame:
        """The rejected visits (``resource_pos`` -1) and rejected resources of accepted visits."""
        visits_df = self.judged_visits.selectExpr(
            "seq_no", "-1 AS resource_pos", "site_name", "id AS ckan_id", "reason"
        )
        resources_df = self.judged_resources.selectExpr(
            "seq_no", "resource_pos", "site_name", "resource_id AS ckan_id", "reason"
        )
        return visits_df.unionByName(resources_df).filter("reason IS NOT NULL")

    @cached_property
    def counts(self) -> DataFrame:
        """Package and resource load counts per portal."""
        package_counts = self.judged_visits.groupBy("site_name").agg(
            F.count("*").alias("packages_seen"),
            F.count_if(F.isnull("reason")).alias("packages_loaded"),
        )
        resource_counts = self.resolved_resources.groupBy("site_name").agg(
            F.expr("count(DISTINCT IF(is_copy, NULL, resource_id))").alias(
                "resources_loaded"
            ),
            F.count_if("is_copy").alias("cached_copies"),
        )
        dfs = [package_counts, resource_counts, self.replies.select("site_name")]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        ).fillna(0)
        totals = [
            F.sum(name).alias(name) for name in combined.columns if name != "site_name"
        ]
        return combined.groupBy("site_name").agg(*totals)
