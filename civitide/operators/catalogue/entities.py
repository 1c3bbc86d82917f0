"""Catalogue entity types, relationships and upsert logic."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions import ColumnOrName, column
from civitide.operators.ranking import first_per_key

SITE = "ckan_site"
ORGANIZATION = "ckan_organization"
PACKAGE = "ckan_package"
LICENSE = "ckan_license"
FILE_RESOURCE = "ckan_resource"
DATASTORE_RESOURCE = "ckan_datastore_resource"

CREATED = "CREATED"
UPDATED = "UPDATED"
RETRIEVED = "RETRIEVED"


class EntityType(NamedTuple):
    """An entity type's required attributes and its relationship to its parent container."""

    required: tuple[str, ...]
    container: str | None = None
    container_column: str | None = None
    relationship: str | None = None


ENTITY_TYPES = {
    SITE: EntityType(("api_url", "site_url")),
    ORGANIZATION: EntityType(
        ("name", "title", "approval_status", "state"),
        SITE,
        "site_qualified_name",
        "ckan_site_to_organizations",
    ),
    PACKAGE: EntityType(
        ("title", "date_published", "url"),
        ORGANIZATION,
        "org_qualified_name",
        "ckan_organization_to_packages",
    ),
    LICENSE: EntityType(("name",)),
    FILE_RESOURCE: EntityType(
        ("format", "last_modified"),
        PACKAGE,
        "package_qualified_name",
        "ckan_package_to_resources",
    ),
    DATASTORE_RESOURCE: EntityType(
        ("format", "last_modified"),
        PACKAGE,
        "package_qualified_name",
        "ckan_package_to_datastore_resources",
    ),
}
LICENSED_UNDER = "ckan_package_to_license"

# One table per entity type.
Entities = Mapping[str, DataFrame]


class MissingEntityError(LookupError):
    """Raised when an upsert with ``create=False`` receives an entity that does not exist."""


def build_qualified_name(name: ColumnOrName, container: ColumnOrName) -> Column:
    """Build a qualified name of the form ``<name>.<container>``."""
    return F.concat(name, F.lit("."), container)


def blanks_to_null(entities: DataFrame) -> DataFrame:
    """Replace empty top-level strings with null. Whitespace and empty arrays are preserved."""
    return entities.selectExpr(
        *[
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in entities.dtypes
        ]
    )


def one_per_name(
    rows: DataFrame, visit: ColumnOrName, update: bool, *keys: str
) -> DataFrame:
    """Deduplicate by qualified name and ``keys``.

    Keep the last visit if ``update`` is set, otherwise the first.
    """
    order = column(visit).desc() if update else column(visit).asc()
    return first_per_key(rows, ["qualified_name", *keys], [order])


def upsert_entities(
    existing: DataFrame | None, incoming: DataFrame, update: bool, create: bool = True
) -> DataFrame:
    """Upsert ``incoming`` into one entity type's table, recording the ``action`` for each row.

    New entities are CREATED, or raise :class:`MissingEntityError` if ``create`` is False. Matched
    entities are fully replaced and marked UPDATED, or left unchanged and marked RETRIEVED if
    ``update`` is False. Unmatched existing rows are kept with a null action.
    """
    key = "qualified_name"
    if not create:
        missing = (
            incoming if existing is None else incoming.join(existing, key, "left_anti")
        )
        if example := missing.select(key).first():
            raise MissingEntityError(f"{example[key]!r} is not in the catalogue.")
    if existing is None:
        return incoming.withColumn("action", F.lit(CREATED))

    row_struct = F.struct(*incoming.columns)
    action = F.when(F.isnull("old"), CREATED).when(
        F.isnotnull("new"), UPDATED if update else RETRIEVED
    )
    merged_row = F.coalesce("new", "old") if update else F.coalesce("old", "new")
    return (
        existing.select(key, row_struct.alias("old"))
        .join(incoming.select(key, row_struct.alias("new")), key, "full")
        .select(merged_row.alias("kept"), action.alias("action"))
        .select("kept.*", "action")
    )


def union_entities(entities: Entities, *columns: str) -> DataFrame:
    """Union all entity tables, selecting ``entity_type``, ``qualified_name`` and ``columns``.

    Missing columns are filled with null. ``parent_qualified_name`` identifies the container.
    """

    def select_columns(entity_type: str, df: DataFrame) -> DataFrame:
        source_columns = {name: name for name in df.columns}
        source_columns["parent_qualified_name"] = ENTITY_TYPES[
            entity_type
        ].container_column
        exprs = [
            f"{source_columns.get(name) or 'string(NULL)'} AS {name}"
            for name in columns
        ]
        return df.selectExpr(
            f"'{entity_type}' AS entity_type", "qualified_name", *exprs
        )

    return reduce(
        DataFrame.unionByName, [select_columns(*entry) for entry in entities.items()]
    )


def edges(entities: Entities) -> DataFrame:
    """Build the entity graph's parent-to-child and package-to-license edges."""

    def build_edges(
        df: DataFrame, name: str, source: tuple[str, str], target: tuple[str, str]
    ):
        return df.selectExpr(
            f"'{name}' AS relationship",
            f"'{source[0]}' AS src_type",
            f"{source[1]} AS src_qn",
            f"'{target[0]}' AS dst_type",
            f"{target[1]} AS dst_qn",
        )

    key = "qualified_name"
    licensed = entities[PACKAGE].filter("license_qualified_name IS NOT NULL")
    dfs = [
        build_edges(
            licensed,
            LICENSED_UNDER,
            (PACKAGE, key),
            (LICENSE, "license_qualified_name"),
        )
    ]
    for entity_type, spec in ENTITY_TYPES.items():
        if spec.container:
            parent = (spec.container, spec.container_column)
            dfs.append(
                build_edges(
                    entities[entity_type], spec.relationship, parent, (entity_type, key)
                )
            )
    return reduce(DataFrame.unionByName, dfs)


def find_missing_attributes(entities: Entities) -> DataFrame:
    """Return one row per entity and missing required attribute."""

    def find_nulls(entity_type: str, df: DataFrame) -> DataFrame:
        missing = [
            F.when(F.isnull(name), name) for name in ENTITY_TYPES[entity_type].required
        ]
        return df.select(
            F.lit(entity_type).alias("entity_type"),
            "qualified_name",
            F.explode(F.array(*missing)).alias("attribute"),
        ).filter("attribute IS NOT NULL")

    return reduce(
        DataFrame.unionByName, [find_nulls(*entry) for entry in entities.items()]
    )
