"""Package resources: files, queryable datastore tables, and cached copies of either."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import empty_to_null, clean_text, is_non_empty, says_true
from civitide.functions.times import iso_epoch_millis
from civitide.operators.catalogue.entities import (
    DATASTORE_RESOURCE,
    FILE_RESOURCE,
    blanks_to_null,
    one_per_name,
    build_qualified_name,
)
from civitide.operators.catalogue.organizations import answers
from civitide.operators.graph import find_roots
from civitide.operators.joins import lookup
from civitide.operators.ordered import collect_ordered_list
from civitide.operators.ranking import latest_per_key
from civitide.scratch import materialize, materialize_measured

PARENT_KEY = ["site_name", "parent_id"]

# The row number that a portal adds to every datastore table.
_INTERNAL_FIELD = "_id"


def validate_resources(accepted_visits: DataFrame) -> DataFrame:
    """Explode visits into one row per resource, with a rejection ``reason`` (null if valid).

    ``visit`` is the sort key for processing order: by package, then datastore tables before files,
    then list position. ``pointer`` is the id of the resource's declared export source.
    """
    reason = F.when(~is_non_empty("resource.name"), "no_name").when(
        ~is_non_empty("resource.url"), "no_url"
    )
    return (
        accepted_visits.select(
            "seq_no",
            "site_name",
            "owner",
            "package_name",
            F.col("qualified_name").alias("package_qualified_name"),
            F.posexplode("resources").alias("resource_pos", "resource"),
        )
        .withColumns(
            {
                "resource_id": F.col("resource.id"),
                "pointer": empty_to_null("resource.datastore_resource_id"),
                "is_datastore": says_true("resource.datastore_active", strip=True),
                "reason": reason,
            }
        )
        .withColumn(
            "visit", F.expr("struct(seq_no, NOT is_datastore AS is_file, resource_pos)")
        )
    )


def select_linked_resources(resources: DataFrame) -> DataFrame:
    """Prune :func:`validate_resources` output to the rows and columns :func:`cached_copies` needs.

    All valid resources with a pointer are kept. A resource without one is never a copy, so only
    the first and last such visits of each referenced id are needed.
    """
    valid = resources.filter("reason IS NULL")
    key_columns = ["site_name", "resource_id", "visit"]
    referrers = valid.filter("pointer IS NOT NULL").selectExpr(
        *key_columns,
        "pointer",
        "reason",
        "struct(resource.url, resource.format) AS resource",
    )
    targets = (
        valid.groupBy(
            "site_name", F.coalesce("pointer", "resource_id").alias("resource_id")
        )
        .agg(
            F.expr("min(visit) FILTER (WHERE pointer IS NULL)").alias("first_visit"),
            F.expr("max(visit) FILTER (WHERE pointer IS NULL)").alias("last_visit"),
            F.count("pointer").alias("pointers"),
        )
        .filter("pointers > 0 AND first_visit IS NOT NULL")
        .withColumn(
            "visit", F.explode(F.array_distinct(F.array("first_visit", "last_visit")))
        )
    )
    return referrers.unionByName(targets.select(*key_columns), allowMissingColumns=True)


def find_candidate_parents(linked: DataFrame) -> DataFrame:
    """Filter :func:`select_linked_resources` output to referenced ids, dropping url and format.

    Only these can be parents of cached copies, and their own copy status depends on no other rows.
    """
    links = linked.drop("resource")
    referrers = links.filter("pointer IS NOT NULL")
    chained = lookup(
        referrers,
        _get_referenced_ids(referrers),
        ["site_name", "resource_id"],
        "left_semi",
    )
    return links.filter("pointer IS NULL").unionByName(chained)


def _get_referenced_ids(resources: DataFrame) -> DataFrame:
    return resources.selectExpr("site_name", "pointer AS resource_id").distinct()


def resolve_copies(resources: DataFrame) -> DataFrame:
    """Add ``is_copy`` and ``parent_id``.

    A resource is a copy if it references an earlier resource on the same portal that is not
    itself a copy. Most resources have no pointer and skip the shuffle.
    """
    referrers = resources.filter("pointer IS NOT NULL")
    flagged = (
        lookup(
            referrers,
            _find_first_originals(resources),
            ["site_name", "pointer"],
            "left",
        )
        .withColumn("is_copy", F.expr("(first_original < visit) IS TRUE"))
        .select(*resources.columns, "is_copy")
    )
    no_pointer = resources.filter("pointer IS NULL").withColumn("is_copy", F.lit(False))
    return no_pointer.unionByName(flagged).withColumn(
        "parent_id", F.expr("IF(is_copy, pointer, NULL)")
    )


def _find_first_originals(resources: DataFrame) -> DataFrame:
    """Return the first non-copy visit, if any, of each referenced id.

    Originals and copies alternate along a pointer chain, so a resource is a copy if its depth is
    odd. Pointer jumping computes the depths in O(log n) steps.

    Only the first visit per id and pointer matters. If an id appears with several pointers, the
    parent is ambiguous: use the first original under the current ``is_copy`` flags, falling back
    to the first visit. The flags are then recomputed until they converge. Each iteration corrects
    at least the earliest wrong flag, and one iteration suffices if no parent is ambiguous.
    """
    join_keys = ["site_name", "pointer"]
    versions = materialize(
        resources.groupBy("site_name", "resource_id", "pointer")
        .agg(F.min("visit").alias("node"))
        .transform(
            lookup,
            _get_referenced_ids(resources),
            ["site_name", "resource_id"],
            "left_semi",
        )
        .withColumn("is_copy", F.lit(False))
    )

    def get_first_visits(versions: DataFrame) -> DataFrame:
        return versions.groupBy("site_name", F.col("resource_id").alias("pointer")).agg(
            F.min("node").alias("first_seen"),
            F.expr("min(node) FILTER (WHERE NOT is_copy)").alias("first_original"),
            F.expr("count(*) > 1").alias("has_choice"),
        )

    while True:
        links, metrics = materialize_measured(
            lookup(versions, get_first_visits(versions), join_keys, "left").selectExpr(
                *join_keys,
                "resource_id",
                "node",
                """CASE WHEN first_original < node THEN first_original
                    WHEN first_seen < node THEN first_seen END AS parent""",
                "is_copy <> ((first_original < node) IS TRUE) AS is_wrong",
                "has_choice",
            ),
            wrong=F.count_if("is_wrong"),
            choices=F.count_if("has_choice"),
        )
        if metrics["wrong"]:
            with_depths = find_roots(links.drop("is_wrong", "has_choice"))
            versions = with_depths.withColumn("is_copy", F.expr("depth % 2 = 1"))
        if not metrics["wrong"] or not metrics["choices"]:
            return get_first_visits(versions).select(*join_keys, "first_original")


def build_resource_entities(resolved: DataFrame, update: bool) -> DataFrame:
    """Build file and datastore entities from the resources that are not copies."""
    is_datastore = F.col("is_datastore")
    originals = resolved.filter("NOT is_copy").withColumn(
        "qualified_name",
        build_qualified_name("resource.name", "package_qualified_name"),
    )
    entity_type = F.when(is_datastore, DATASTORE_RESOURCE).otherwise(FILE_RESOURCE)
    last_modified = F.coalesce("resource.last_modified", "resource.created")
    entities = one_per_name(originals, "visit", update, "is_datastore").select(
        entity_type.alias("entity_type"),
        "qualified_name",
        "package_qualified_name",
        "resource.name",
        F.col("resource_id").alias("ckan_id"),
        F.col("site_name").alias("ckan_site_name"),
        "owner",
        _belongs_to_description("package_name").alias("description"),
        F.when(is_datastore, "datastore")
        .otherwise(F.lower("resource.format"))
        .alias("format"),
        "resource.url",
        is_datastore.alias("datastore_active"),
        iso_epoch_millis(last_modified).alias("last_modified"),
    )
    return blanks_to_null(entities)


def cached_copies(resolved: DataFrame, linked: DataFrame | None = None) -> DataFrame:
    """Return one row per copy seen after its parent's last load; each load resets the copy list.

    Any resource that references an id after its last load is a copy. If ``linked`` (from
    :func:`select_linked_resources`) is given, copies are read directly from it and ``resolved``
    only needs to contain their parents.
    """
    if linked is None:
        candidates = resolved.filter("is_copy")
    else:
        candidates = linked.filter("pointer IS NOT NULL").withColumnRenamed(
            "pointer", "parent_id"
        )
    latest_loads = (
        resolved.filter("NOT is_copy")
        .groupBy("site_name", F.col("resource_id").alias("parent_id"))
        .agg(F.max("visit").alias("loaded_at"))
    )
    return (
        lookup(candidates, latest_loads, PARENT_KEY)
        .filter("visit > loaded_at")
        .selectExpr(
            *PARENT_KEY,
            "visit",
            "resource_id AS ckan_id",
            "resource.url",
            "lower(resource.format) AS format",
        )
    )


def cached_resource_lists(copies: DataFrame) -> DataFrame:
    """Collect each parent's :func:`cached_copies` into a list in visit order."""
    lists = collect_ordered_list(
        copies,
        PARENT_KEY,
        order=["visit"],
        block=F.shiftright("visit.seq_no", 10),
        cached_resources=F.struct("ckan_id", "url", "format"),
    )
    return lists.withColumn("copy_count", F.size("cached_resources"))


def with_data_dictionaries(
    tables: DataFrame, replies: DataFrame, fix_newlines: bool = False
) -> DataFrame:
    """Add ``data_dictionary`` to each datastore entity from its latest successful reply.

    The dictionary is empty if there is no such reply, so a failed API call never fails the load.
    """
    keys = ["_site", "ckan_id"]
    column_lists = answers(replies, "datastore_search").selectExpr(
        "site_name AS _site", "argument AS ckan_id", "seq_no", "result.fields"
    )

    def build_entry(field: Column) -> Column:
        notes = field["info"]["notes"]
        description = F.when(is_non_empty(notes), clean_text(notes, fix_newlines))
        return F.struct(
            field["id"].alias("name"),
            description.otherwise(_belongs_to_description("qualified_name")).alias(
                "description"
            ),
            field["type"].alias("data_type"),
        )

    data_fields = F.filter(
        "fields", lambda field: ~field["id"].eqNullSafe(_INTERNAL_FIELD)
    )
    dictionary = F.coalesce(F.transform(data_fields, build_entry), F.array())
    return (
        tables.withColumn("_site", F.coalesce("ckan_site_name", F.lit("")))
        .transform(lookup, latest_per_key(column_lists, keys, ["seq_no"]), keys, "left")
        .select(*tables.columns, dictionary.alias("data_dictionary"))
    )


def _belongs_to_description(name_column: str) -> Column:
    return F.concat(F.lit("Belongs to "), name_column)
