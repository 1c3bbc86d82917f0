"""Normalize package and license metadata from different portals into a common schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import (
    empty_to_null,
    clean_text,
    is_non_empty,
    says_true,
    slug,
)
from civitide.functions.times import iso_epoch_millis
from civitide.operators.catalogue.entities import (
    blanks_to_null,
    one_per_name,
    build_qualified_name,
)
from civitide.operators.joins import lookup
from civitide.operators.ordered import quantile_block, count_before, scan

# Package URL paths, selected by the first keyword found in the organization's qualified name.
DATASET_PATHS = {
    "toronto": "dataset/",
    "ontario": "dataset/",
    "canada": "data/en/dataset/",
}

ATTRIBUTES = (
    "qualified_name",
    "org_qualified_name",
    "name",
    "title",
    "ckan_id",
    "ckan_site_name",
    "owner",
    "owner_division",
    "owner_email",
    "author",
    "author_email",
    "maintainer",
    "maintainer_email",
    "information_url",
    "license_title",
    "refresh_rate",
    "date_published",
    "is_retired",
    "url",
)
TEXT_ATTRIBUTES = ("description", "user_description", "notes", "limitations")


def add_listing_positions(visits: DataFrame) -> DataFrame:
    """Add ``package_pos``, each visit's zero-based position in its portal's listing."""
    block = quantile_block(visits, "seq_no")
    return scan(visits, ["site_name"], ["seq_no"], block, package_pos=count_before())


def limit_visits_per_portal(visits: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` visits per portal, or all visits if ``limit`` is 0 or None.

    To avoid sorting wide rows, rank only the sequence numbers and filter on a per-portal cutoff.
    """
    if not limit:
        return visits
    cutoffs = (
        add_listing_positions(visits.select("site_name", "seq_no"))
        .filter(F.col("package_pos") < limit)
        .groupBy("site_name")
        .agg(F.max("seq_no").alias("_last"))
    )
    return lookup(visits, cutoffs, "site_name").filter("seq_no <= _last").drop("_last")


def validate_visits(
    visits: DataFrame, organizations: DataFrame, owner: str
) -> DataFrame:
    """Add derived names, an owner and a rejection ``reason`` (null if valid) to each visit.

    Some portals use the id as the package name; in that case the title is used instead.
    """
    known_orgs = organizations.selectExpr(
        "qualified_name AS org_qualified_name", "true AS _known"
    )
    reason = (
        F.when(~is_non_empty("organization.name"), "no_organization")
        .when(F.isnull("_known"), "unknown_organization")
        .when(~is_non_empty("package_name"), "no_name")
    )
    return (
        visits.withColumn("site_slug", slug("site_name"))
        .withColumns(
            {
                "package_name": F.expr("IF(name = id, title, name)"),
                "org_qualified_name": build_qualified_name(
                    "organization.name", "site_slug"
                ),
                "license_qualified_name": build_qualified_name(
                    empty_to_null("license_id"), "site_slug"
                ),
                "owner": F.coalesce(empty_to_null("owner_email"), F.lit(owner)),
            }
        )
        .join(known_orgs, "org_qualified_name", "left")
        .withColumns(
            {
                "qualified_name": build_qualified_name(
                    "package_name", "org_qualified_name"
                ),
                "reason": reason,
            }
        )
        .drop("_known")
    )


def package_entities(
    visits: DataFrame,
    fix_newlines: bool = False,
    dataset_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build package entities from deduplicated visits.

    Text cleaning is deferred to this step so that it does not run on discarded duplicates.
    ``dataset_paths`` maps site names to URL paths that override :data:`DATASET_PATHS`.
    """
    raw_description = F.coalesce(empty_to_null("excerpt"), "notes")
    normalized_columns = {
        "name": F.col("package_name"),
        "ckan_id": F.col("id"),
        "ckan_site_name": F.col("site_name"),
        "owner_division": F.coalesce(
            empty_to_null("owner_division"), "organization.name"
        ),
        # These three fall back only on null: an empty string counts as an explicit value.
        "maintainer": F.coalesce("maintainer", "mantainer"),
        "refresh_rate": F.lower(F.coalesce("refresh_rate", "update_frequency")),
        "date_published": iso_epoch_millis(
            F.coalesce("date_published", "metadata_created")
        ),
        "is_retired": says_true("is_retired"),
        "url": F.concat(
            "portal_url", _dataset_path(dataset_paths or {}), "name", F.lit("/")
        ),
        "user_description": raw_description,
        "description": clean_text(raw_description, fix_newlines),
        "notes": clean_text("notes", fix_newlines),
        "limitations": clean_text("limitations", fix_newlines),
    }
    entities = visits.withColumns(normalized_columns)
    return blanks_to_null(
        entities.select(*ATTRIBUTES, *TEXT_ATTRIBUTES, "license_qualified_name")
    )


def build_license_entities(accepted_visits: DataFrame, update: bool) -> DataFrame:
    """Build one entity per portal and license id from all accepted visits, even superseded ones."""
    licenses = accepted_visits.filter(is_non_empty("license_id")).selectExpr(
        "license_qualified_name AS qualified_name",
        "license_id AS ckan_id",
        "license_title AS name",
        "license_url AS url",
        "site_name AS ckan_site_name",
        "seq_no",
    )
    return blanks_to_null(one_per_name(licenses, "seq_no", update).drop("seq_no"))


def _dataset_path(site_overrides: Mapping[str, str]) -> Column:
    site = F.col("site_name")
    organization = F.col("org_qualified_name")
    return F.coalesce(
        *[F.when(site == name, path) for name, path in site_overrides.items()],
        *[
            F.when(organization.contains(keyword), path)
            for keyword, path in DATASET_PATHS.items()
        ],
    )
