"""Reports over the status log that migration runs write.

Every run appends one status row per processed object; a run stops at its
first failure and later runs retry the rest.  These jobs turn the log into
run reports, per-run summaries, the latest state per object, restart lists,
failure classes and progress per schema.

"Latest" is always decided by ``max_by`` over ``(started_at, status_id)``
inside a grouped aggregation, which Spark computes partially on each task
before the shuffle, so a heavily retried object does not form a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.text import trim_ws
from tablemigrate.plans.inventory import SOURCE_CATALOG, distinct_objects, full_name
from tablemigrate.sources.tables import read_raw

QUANTILE_ACCURACY = 10000


def distinct_status(log: DataFrame, condition=None) -> DataFrame:
    """One row per ``status_id`` (re-delivered rows are identical copies), optionally filtered first."""
    if condition is not None:
        log = log.where(condition)
    return log.dropDuplicates(["status_id"])


def _recency():
    return F.struct("started_at", "status_id")


# --- run_report ------------------------------------------------------------------


def run_report(log: DataFrame) -> DataFrame:
    """The five-column report of every run, one line per processed object."""
    return distinct_status(log).select(
        "run_id",
        "object_seq",
        "source_object_type",
        "source_object_full_name",
        "target_object_full_name",
        "sync_status_code",
        "sync_status_description",
    )


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(read_raw(spark, data_dir, "sync_status_log"))


RUN_REPORT_SQL = """
SELECT DISTINCT ON (status_id) run_id, object_seq, source_object_type, source_object_full_name,
       target_object_full_name, sync_status_code, sync_status_description
FROM sync_status_log
"""


# --- run_summary -----------------------------------------------------------------


def run_summary(log: DataFrame) -> DataFrame:
    """Objects, successes, failures, unfinished objects, time span and outcome per run."""
    code = F.col("sync_status_code")
    summary = distinct_status(log).groupBy("run_id").agg(
        F.min("run_strategy").alias("run_strategy"),
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(code == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(code == "FAILED", 1)).alias("failed"),
        F.count(F.when(code.isNull(), 1)).alias("unfinished"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    )
    outcome = (
        F.when(F.col("unfinished") > 0, "STOPPED").when(F.col("failed") > 0, "FAILED").otherwise("COMPLETED")
    )
    return summary.withColumn("outcome", outcome)


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_summary(read_raw(spark, data_dir, "sync_status_log"))


RUN_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (status_id) * FROM sync_status_log)
SELECT run_id, min(run_strategy) AS run_strategy, count(*) AS objects,
       count(*) FILTER (WHERE sync_status_code = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE sync_status_code = 'FAILED') AS failed,
       count(*) FILTER (WHERE sync_status_code IS NULL) AS unfinished,
       min(started_at) AS started_at, max(finished_at) AS finished_at,
       CASE WHEN count(*) FILTER (WHERE sync_status_code IS NULL) > 0 THEN 'STOPPED'
            WHEN count(*) FILTER (WHERE sync_status_code = 'FAILED') > 0 THEN 'FAILED' ELSE 'COMPLETED' END AS outcome
FROM l GROUP BY run_id
"""


# --- object_latest_status --------------------------------------------------------


def latest_attempts(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the latest attempt (as struct ``last``) and the number of attempts."""
    return distinct_status(log).groupBy(*keys).agg(
        F.max_by(
            F.struct(
                "status_id", "run_id", "run_strategy", "sync_status_code", "started_at", "finished_at"
            ),
            _recency(),
        ).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
    )


def object_latest_status(log: DataFrame) -> DataFrame:
    """One row per source and target pair holding its latest attempt over all strategies."""
    return latest_attempts(log, ["source_object_full_name", "target_object_full_name"]).select(
        "source_object_full_name",
        "target_object_full_name",
        F.col("last.status_id").alias("status_id"),
        F.col("last.run_id").alias("run_id"),
        F.col("last.run_strategy").alias("run_strategy"),
        F.col("last.sync_status_code").alias("sync_status_code"),
        F.col("last.finished_at").alias("finished_at"),
        "attempts",
    )


def object_latest_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return object_latest_status(read_raw(spark, data_dir, "sync_status_log"))


OBJECT_LATEST_STATUS_SQL = """
WITH l AS (SELECT DISTINCT ON (status_id) * FROM sync_status_log),
r AS (SELECT *, row_number() OVER (PARTITION BY source_object_full_name, target_object_full_name
                                   ORDER BY started_at DESC, status_id DESC) AS rn,
             count(*) OVER (PARTITION BY source_object_full_name, target_object_full_name) AS attempts FROM l)
SELECT source_object_full_name, target_object_full_name, status_id, run_id, run_strategy,
       sync_status_code, finished_at, attempts FROM r WHERE rn = 1
"""


# --- resume_after_stop -----------------------------------------------------------


def resume_after_stop(log: DataFrame) -> DataFrame:
    """Groups (strategy, source, target) whose latest attempt did not succeed."""
    keys = ["run_strategy", "source_object_full_name", "target_object_full_name"]
    latest = latest_attempts(log, keys)
    return latest.where(~F.col("last.sync_status_code").eqNullSafe(F.lit("SUCCESS"))).select(
        *keys,
        F.col("last.status_id").alias("last_status_id"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.sync_status_code").alias("last_code"),
        "attempts",
    )


def resume_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_after_stop(read_raw(spark, data_dir, "sync_status_log"))


RESUME_AFTER_STOP_SQL = """
WITH l AS (SELECT DISTINCT ON (status_id) * FROM sync_status_log),
r AS (SELECT *, row_number() OVER (PARTITION BY run_strategy, source_object_full_name, target_object_full_name
                                   ORDER BY started_at DESC, status_id DESC) AS rn,
             count(*) OVER (PARTITION BY run_strategy, source_object_full_name, target_object_full_name) AS attempts
      FROM l)
SELECT run_strategy, source_object_full_name, target_object_full_name, status_id AS last_status_id,
       run_id AS last_run_id, sync_status_code AS last_code, attempts
FROM r WHERE rn = 1 AND sync_status_code IS DISTINCT FROM 'SUCCESS'
"""


# --- failure_classes -------------------------------------------------------------


def error_line(description):
    """The last line of a traceback that is not blank."""
    lines = F.filter(F.split(description, "\n", -1), lambda line: trim_ws(line) != "")
    return F.try_element_at(lines, F.lit(-1))


def failure_classes(log: DataFrame) -> DataFrame:
    """Failed attempts grouped by strategy, error class and bracketed error code."""
    failed = distinct_status(log, F.col("sync_status_code") == "FAILED")
    line = error_line(F.col("sync_status_description"))
    code_pattern = r"\[([^\]]*)\]"
    classified = failed.select(
        "run_strategy",
        F.trim(F.substring_index(line, ":", 1)).alias("error_class"),
        F.when(line.rlike(code_pattern), F.regexp_extract(line, code_pattern, 1)).alias("error_code"),
        "source_object_full_name",
        "started_at",
    )
    return classified.groupBy("run_strategy", "error_class", "error_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("source_object_full_name").alias("objects"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def failure_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_classes(read_raw(spark, data_dir, "sync_status_log"))


FAILURE_CLASSES_SQL = """
WITH l AS (SELECT DISTINCT ON (status_id) * FROM sync_status_log WHERE sync_status_code = 'FAILED'),
e AS (SELECT *, list_filter(string_split(sync_status_description, chr(10)), lambda x: trim(x) <> '')[-1] AS line FROM l),
c AS (SELECT run_strategy, trim(split_part(line, ':', 1)) AS error_class,
             CASE WHEN regexp_matches(line, '\\[[^\\]]*\\]') THEN regexp_extract(line, '\\[([^\\]]*)\\]', 1) END AS error_code,
             source_object_full_name, started_at FROM e)
SELECT run_strategy, error_class, error_code, count(*) AS failures,
       count(DISTINCT source_object_full_name) AS objects, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM c GROUP BY 1, 2, 3
"""


# --- migration_progress ----------------------------------------------------------


def migration_progress(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Per source schema: crawled objects migrated, failed or never attempted."""
    sources = distinct_objects(objects, F.col("catalog_name") == SOURCE_CATALOG).select(
        "object_id", "schema_name", F.lower(full_name()).alias("_name")
    )
    latest = (
        distinct_status(log)
        .groupBy(F.lower("source_object_full_name").alias("_name"))
        .agg(F.max_by("sync_status_code", _recency()).alias("code"), F.lit(True).alias("seen"))
    )
    joined = sources.join(latest, "_name", "left")
    return joined.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("code") == "SUCCESS", 1)).alias("migrated"),
        F.count(F.when(F.col("seen") & ~F.col("code").eqNullSafe(F.lit("SUCCESS")), 1)).alias("failed"),
        F.count(F.when(F.col("seen").isNull(), 1)).alias("never_attempted"),
    )


def migration_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_progress(
        read_raw(spark, data_dir, "catalog_objects"), read_raw(spark, data_dir, "sync_status_log")
    )


MIGRATION_PROGRESS_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects WHERE catalog_name = 'legacy'),
l AS (SELECT DISTINCT ON (status_id) * FROM sync_status_log),
r AS (SELECT lower(source_object_full_name) AS n, sync_status_code AS code,
             row_number() OVER (PARTITION BY lower(source_object_full_name) ORDER BY started_at DESC, status_id DESC) AS rn
      FROM l),
j AS (SELECT o.schema_name, r.n, r.code FROM o
      LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON r.n = lower(o.catalog_name || '.' || o.schema_name || '.' || o.object_name))
SELECT schema_name, count(*) AS objects, count(*) FILTER (WHERE code = 'SUCCESS') AS migrated,
       count(*) FILTER (WHERE n IS NOT NULL AND code IS DISTINCT FROM 'SUCCESS') AS failed,
       count(*) FILTER (WHERE n IS NULL) AS never_attempted
FROM j GROUP BY 1
"""


# --- strategy_duration_quantiles -------------------------------------------------


def strategy_duration_quantiles(log: DataFrame) -> DataFrame:
    """Rows and approximate 50th and 95th percentile duration (seconds) per strategy."""
    finished = distinct_status(log, F.col("finished_at").isNotNull())
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6)
    return (
        finished.groupBy("run_strategy")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(seconds, [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "run_strategy",
            "rows",
            F.col("q")[0].cast("double").alias("p50_seconds"),
            F.col("q")[1].cast("double").alias("p95_seconds"),
        )
    )


def strategy_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy_duration_quantiles(read_raw(spark, data_dir, "sync_status_log"))


# --- stamp plan ------------------------------------------------------------------

# Provenance method recorded for each run strategy; other strategies leave no stamp.
STAMP_METHOD_BY_STRATEGY = {
    "clone": "cloned",
    "ctas": "upgraded",
    "sync_table": "synced",
    "sync_external": "synced",
}


def stamps_from_log(log: DataFrame) -> DataFrame:
    """Per source object name and method: the latest successful target and finish time."""
    mapping = F.create_map(*[F.lit(x) for kv in STAMP_METHOD_BY_STRATEGY.items() for x in kv])
    ok = distinct_status(log, F.col("sync_status_code") == "SUCCESS").withColumn(
        "method", mapping[F.col("run_strategy")]
    )
    return (
        ok.where(F.col("method").isNotNull())
        .groupBy(F.lower("source_object_full_name").alias("_name"), "method")
        .agg(
            F.max_by(
                F.struct("target_object_full_name", "finished_at", "run_strategy", "run_id"),
                F.struct("finished_at", "status_id"),
            ).alias("s")
        )
    )


def stamp_lineage(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Provenance stamps after merging the latest successful runs into the source objects.

    For every source object and method the latest successful run (by
    ``finished_at``, then ``status_id``) replaces the stamp of that method;
    stamps of other methods stay as they were.  Log names are matched to
    objects ignoring case.
    """
    from tablemigrate.plans.inventory import lineage_stamps

    existing = lineage_stamps(objects).select(
        "object_id", "method", "target_name", "stamped_at", "stamped_by", "stamp_type"
    )
    sources = distinct_objects(objects, F.col("catalog_name") == SOURCE_CATALOG).select(
        "object_id", F.lower(full_name()).alias("_name")
    )
    fresh = stamps_from_log(log).join(sources, "_name").select(
        "object_id",
        "method",
        F.col("s.target_object_full_name").alias("target_name"),
        F.col("s.finished_at").alias("stamped_at"),
        F.concat(F.lit("run "), F.col("s.run_id").cast("string")).alias("stamped_by"),
        F.col("s.run_strategy").alias("stamp_type"),
    )
    kept = existing.join(fresh.select("object_id", "method"), ["object_id", "method"], "left_anti")
    return kept.unionByName(fresh)


def stamp_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stamp_lineage(read_raw(spark, data_dir, "catalog_objects"), read_raw(spark, data_dir, "sync_status_log"))


STAMP_LINEAGE_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects WHERE catalog_name = 'legacy'),
p AS (SELECT object_id, unnest(properties) AS kv FROM o),
q AS (SELECT object_id, regexp_extract(kv.key, '^(cloned|upgraded|synced)_(to|by|at|type)$', 1) AS method,
             regexp_extract(kv.key, '^(cloned|upgraded|synced)_(to|by|at|type)$', 2) AS suffix, kv.value AS value
      FROM p WHERE regexp_matches(kv.key, '^(cloned|upgraded|synced)_(to|by|at|type)$')),
e AS (SELECT object_id, method, first(value) FILTER (WHERE suffix = 'to') AS target_name,
             try_strptime(first(value) FILTER (WHERE suffix = 'at'), '%Y-%m-%d %H:%M:%S') AS stamped_at
      FROM q GROUP BY 1, 2),
l AS (SELECT DISTINCT ON (status_id) *, CASE run_strategy WHEN 'clone' THEN 'cloned' WHEN 'ctas' THEN 'upgraded'
             WHEN 'sync_table' THEN 'synced' WHEN 'sync_external' THEN 'synced' END AS method
      FROM sync_status_log WHERE sync_status_code = 'SUCCESS'),
r AS (SELECT lower(source_object_full_name) AS n, method, target_object_full_name, finished_at,
             row_number() OVER (PARTITION BY lower(source_object_full_name), method
                                ORDER BY finished_at DESC NULLS LAST, status_id DESC) AS rn
      FROM l WHERE method IS NOT NULL),
f AS (SELECT o.object_id, r.method, r.target_object_full_name AS target_name, r.finished_at AS stamped_at
      FROM r JOIN o ON r.n = lower(o.catalog_name || '.' || o.schema_name || '.' || o.object_name) WHERE r.rn = 1)
SELECT object_id, method, target_name, stamped_at FROM f
UNION ALL
SELECT object_id, method, target_name, stamped_at FROM e
WHERE (object_id, method) NOT IN (SELECT (object_id, method) FROM f)
"""
