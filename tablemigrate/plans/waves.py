"""What has to move together, which storage the target needs first, and what can go afterwards.

Objects at one location are tied to that location, never to each other, so a location that
thousands of tables share adds one link for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.graphs import connected_components
from tablemigrate.functions.paths import slash_prefixes, strip_one_trailing_slash
from tablemigrate.plans.function_catalog import function_inventory
from tablemigrate.plans.inventory import SOURCE_CATALOG, TABLE_TYPES, distinct_objects, full_name
from tablemigrate.plans.locations import ROOT_SCHEME, winning_mounts
from tablemigrate.plans.runs import distinct_status
from tablemigrate.plans.storage import latest_files
from tablemigrate.plans.view_graph import reference_names, source_views, view_dependency_levels
from tablemigrate.session import cut_lineage
from tablemigrate.sources.tables import read_raw


def source_names(objects: DataFrame) -> DataFrame:
    """``object_id`` of every source object under its lower-case name; several objects may share one."""
    sources = distinct_objects(objects, F.col("catalog_name") == SOURCE_CATALOG)
    return sources.select("object_id", F.lower(full_name()).alias("ref_name"))


def view_reads(objects: DataFrame) -> DataFrame:
    """``reader_id`` (a source view) and ``object_id`` of each source object that it reads."""
    names = F.explode(reference_names(F.col("view_text"), F.col("schema_name")))
    reads = source_views(objects).select(F.col("object_id").alias("reader_id"), names.alias("ref_name"))
    return reads.join(source_names(objects), "ref_name").select("reader_id", "object_id")


def located(objects: DataFrame) -> DataFrame:
    return objects.where("location is not null").select("object_id", strip_one_trailing_slash(F.col("location")).alias("loc"))


# --- migration_groups -------------------------------------------------------------


def migration_groups(objects: DataFrame, listings: DataFrame) -> DataFrame:
    """The group of every source object: all that views or shared storage tie to it.

    ``group_id`` is the smallest ``object_id`` of the group; an object without ties is a
    group of its own.  ``group_bytes`` sums the files in the latest listings.
    """
    sources = distinct_objects(objects, F.col("catalog_name") == SOURCE_CATALOG)
    places = located(sources)
    first = places.groupBy("loc").agg(F.min("object_id").alias("b"))
    same = places.join(first, "loc").select(F.col("object_id").alias("a"), "b")
    above = first.select(F.col("b").alias("a"), F.explode(slash_prefixes(F.col("loc"))).alias("loc"))
    nested = above.join(first, "loc").select("a", "b")
    labels = connected_components(view_reads(objects).toDF("a", "b").union(same).union(nested))

    sizes = latest_files(listings).groupBy("object_id").agg(F.sum("file_size").alias("bytes"))
    members = (
        sources.select("object_id", "object_type", full_name().alias("source_name"))
        .join(labels.toDF("object_id", "label"), "object_id", "left")
        .join(sizes, "object_id", "left")
        .withColumn("group_id", F.coalesce("label", "object_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_objects"),
        F.count_if(F.col("object_type") == "VIEW").alias("group_views"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("group_bytes"),
    )
    return members.select("object_id", "source_name", "group_id").join(groups, "group_id").select(
        "object_id", "source_name", "group_id", "group_objects", "group_views", "group_bytes"
    )


def migration_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_groups(read_raw(spark, data_dir, "catalog_objects"), read_raw(spark, data_dir, "file_listings"))


# --- external_location_plan --------------------------------------------------------


def external_location_plan(objects: DataFrame, mounts: DataFrame, root: str = ROOT_SCHEME) -> DataFrame:
    """The fewest storage prefixes that cover all mounts and all source tables with their own URI.

    None of them lies within another.  ``tables`` counts the tables served by each, those in
    mounted folders through their mount; ``mount_points`` lists the mounts.
    """
    tables = distinct_objects(
        objects, (F.col("catalog_name") == SOURCE_CATALOG) & F.col("object_type").isin(*TABLE_TYPES)
    ).where("location is not null").select("object_id", "location")
    folder = lambda c: F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))
    mounted = mounts.select("mount_point", folder(F.col("source")).alias("url"))
    bucket = folder(F.regexp_extract("location", "^(?s)(.*?://[^/]*/?)", 1))
    own = tables.where(~F.startswith("location", F.lit(root)) & F.contains("location", F.lit("://"))).select("object_id", bucket.alias("url"))
    served = winning_mounts(tables, mounts, root).select("object_id", folder(F.col("source")).alias("url")).union(own)

    urls = mounted.select("url").union(own.select("url")).distinct()
    prefixes = F.transform(slash_prefixes(F.col("url")), lambda p: F.concat(p, F.lit("/")))
    covering = urls.select("url", F.explode(prefixes).alias("outer")).join(urls.toDF("outer"), "outer")
    outermost = covering.groupBy("url").agg(F.min_by("outer", F.length("outer")).alias("outer"))
    points = mounted.join(outermost, "url").groupBy("outer").agg(F.array_sort(F.collect_set("mount_point")).alias("mount_points"))
    counts = served.join(outermost, "url").groupBy("outer").agg(F.countDistinct("object_id").alias("tables"))
    return (
        outermost.select("outer").distinct().join(points, "outer", "left").join(counts, "outer", "left").select(
            F.col("outer").alias("url"),
            F.coalesce("mount_points", F.array().cast("array<string>")).alias("mount_points"),
            F.coalesce("tables", F.lit(0)).cast("long").alias("tables"),
        )
    )


def external_location_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_location_plan(read_raw(spark, data_dir, "catalog_objects"), read_raw(spark, data_dir, "mount_points"))


# --- source_retirement_plan ----------------------------------------------------------

COPYING = ("clone", "ctas")
MIGRATING = (*COPYING, "sync_table", "sync_external")


def neighbours_in_storage(objects: DataFrame) -> DataFrame:
    """``object_id`` and ``shared_with``: how many other objects lie at its location, above it or below it."""
    places = located(distinct_objects(objects))
    counts = places.groupBy("loc").agg(F.count("*").alias("n"))
    inner = counts.select("loc", "n", F.explode(slash_prefixes(F.col("loc"))).alias("outer"))
    pairs = inner.join(counts.toDF("outer", "m"), "outer")
    around = pairs.select("loc", F.col("m").alias("n")).union(pairs.select("outer", "n")).union(counts)
    total = around.groupBy("loc").agg((F.sum("n") - 1).alias("shared_with"))
    return places.join(total, "loc").select("object_id", "shared_with")


def source_retirement_plan(objects: DataFrame, log: DataFrame, listings: DataFrame, functions: DataFrame) -> DataFrame:
    """Which source tables can be dropped after their migration, and what speaks against the others.

    A table is kept while its target is missing, files changed after they were copied, a view or
    function reads it, or, if managed, another object shares its files, which dropping it deletes.
    """
    sources = distinct_objects(
        objects, (F.col("catalog_name") == SOURCE_CATALOG) & F.col("object_type").isin(*TABLE_TYPES)
    ).select("object_id", "object_type", full_name().alias("source_name"), F.lower(full_name()).alias("ref_name"))
    done = distinct_status(log, (F.col("sync_status_code") == "SUCCESS") & F.col("run_strategy").isin(*MIGRATING)).where(
        "not (sync_command_status_code <=> 'DRY_RUN_SUCCESS')"
    )
    latest = done.groupBy(F.lower("source_object_full_name").alias("ref_name")).agg(
        F.max_by(F.struct("target_object_full_name", "started_at", "run_strategy"), F.struct("started_at", "status_id")).alias("last")
    )
    held = distinct_objects(objects).select(F.lower(full_name()).alias("target"), F.lit(True).alias("held")).distinct()
    moved = (
        sources.join(latest, "ref_name", "left")
        .withColumns({"migrated_to": F.col("last.target_object_full_name"), "migrated_at": F.col("last.started_at")})
        .join(held, F.lower("migrated_to") == F.col("target"), "left")
    )
    copied = moved.where(F.col("last.run_strategy").isin(*COPYING)).select("object_id", "migrated_at")
    changed = latest_files(listings).join(copied, "object_id").where("modified_at > migrated_at")
    changed = changed.groupBy("object_id").agg(F.count("*").alias("changed_files"))

    schema = F.element_at(F.split("name", r"\."), -2)
    bodies = function_inventory(functions).where("body is not null")
    called = bodies.select("function_id", F.explode(reference_names(F.col("body"), schema)).alias("ref_name"))
    called = called.join(source_names(objects), "ref_name").select("function_id", "object_id")
    readers = view_reads(objects).select("object_id").union(called.select("object_id")).groupBy("object_id").agg(F.count("*").alias("readers"))

    none = F.lit(0).cast("long")
    plan = (
        moved.join(changed, "object_id", "left")
        .join(readers, "object_id", "left")
        .join(neighbours_in_storage(objects), "object_id", "left")
        .select(
            "object_id",
            "object_type",
            "source_name",
            "migrated_to",
            "migrated_at",
            F.coalesce("held", F.lit(False)).alias("target_exists"),
            *(F.coalesce(c, none).alias(c) for c in ("changed_files", "readers", "shared_with")),
        )
    )
    unused = F.expr("target_exists and changed_files = 0 and readers = 0 and (object_type = 'EXTERNAL' or shared_with = 0)")
    return plan.withColumn("decision", F.when(unused, "DROP").otherwise("KEEP")).drop("object_type")


def source_retirement_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("catalog_objects", "sync_status_log", "file_listings", "function_lines")
    return source_retirement_plan(*(read_raw(spark, data_dir, t) for t in tables))


# --- view_readiness ---------------------------------------------------------------

#: Ways to migrate an object that leave its rows readable in the target.
MOVING_STRATEGIES = ["clone", "ctas", "sync_table", "sync_external"]


def read_through_views(objects: DataFrame) -> DataFrame:
    """``reader_id`` and ``object_id`` of all that a source view reads, itself or through other views.

    Each turn follows one more link from the pairs found last, so there are as many turns as
    the longest chain of views has links, and cycles end when they bring nothing new.
    """
    reads = cut_lineage(view_reads(objects).distinct())
    onward = reads.toDF("object_id", "next_id")
    found = last = reads
    while not last.isEmpty():
        further = last.join(onward, "object_id").select("reader_id", F.col("next_id").alias("object_id")).distinct()
        last = cut_lineage(further.join(found, ["reader_id", "object_id"], "left_anti"))
        found = found.union(last)
    return found


def view_readiness(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Per source view: READY once all tables beneath it are migrated, WAITING with those that
    are not, or BROKEN when the view can never be created."""
    tables = distinct_objects(objects, (F.col("catalog_name") == SOURCE_CATALOG) & (F.col("object_type") != "VIEW"))
    moved = log.where(
        (F.col("sync_status_code") == "SUCCESS")
        & F.col("run_strategy").isin(MOVING_STRATEGIES)
        & ~F.col("sync_command_status_code").eqNullSafe("DRY_RUN_SUCCESS")
    ).select(F.lower("source_object_full_name").alias("key"), F.lit(True).alias("moved"))
    named = tables.select("object_id", full_name().alias("name")).withColumn("key", F.lower("name"))
    beneath = read_through_views(objects).join(named.join(moved.distinct(), "key", "left"), "object_id")
    needs = beneath.groupBy(F.col("reader_id").alias("view_object_id")).agg(
        F.count("*").alias("needs"), F.array_sort(F.collect_set(F.when(F.col("moved").isNull(), F.col("name")))).alias("waiting_for")
    )
    waiting_for = F.coalesce("waiting_for", F.array().cast("array<string>"))
    status = F.when(F.col("status") != "OK", "BROKEN").when(F.size(waiting_for) > 0, "WAITING").otherwise("READY")
    return view_dependency_levels(objects).join(needs, "view_object_id", "left").select(
        "view_object_id",
        F.col("view_name").alias("source_name"),
        F.coalesce("needs", F.lit(0).cast("long")).alias("needs"),
        waiting_for.alias("waiting_for"),
        status.alias("status"),
    )


def view_readiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_readiness(read_raw(spark, data_dir, "catalog_objects"), read_raw(spark, data_dir, "sync_status_log"))
