"""Audits of exported job definitions.

Jobs run on clusters whose security mode decides whether they can read tables
of the new catalog.  A job may be exported many times; its current definition
is the export with the greatest ``exported_at``.  The current row is picked by
``max_by`` in a grouped aggregation - partial per task - so a job exported
very often never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.sources.tables import read_raw

# Security modes in which a cluster belongs to a single user.
SINGLE_USER_MODES = ("SINGLE_USER", "LEGACY_SINGLE_USER")


def current_definitions(exports: DataFrame) -> DataFrame:
    """The latest export of every job.

    Exports equal in job and time are copies, so ``max_by`` needs no prior
    deduplication: one partial aggregation and one shuffle keyed by job.
    """
    latest = exports.groupBy("job_id").agg(
        F.max_by(
            F.struct("exported_at", "job_name", "creator_user_name", "settings"), F.col("exported_at")
        ).alias("c")
    )
    return latest.select("job_id", "c.exported_at", "c.job_name", "c.creator_user_name", "c.settings")


def matching_clusters(settings, modes=SINGLE_USER_MODES):
    """Number of job clusters whose mode is one of ``modes``; 0 for NULL or empty lists."""
    clusters = F.coalesce(settings["job_clusters"], F.array())
    hits = F.filter(clusters, lambda c: c["new_cluster"]["data_security_mode"].isin(*modes))
    return F.coalesce(F.size(hits), F.lit(0)).cast("int")


def job_mode_audit(exports: DataFrame, modes=SINGLE_USER_MODES) -> DataFrame:
    """Jobs whose current definition has any job cluster in single-user mode, once each."""
    current = current_definitions(exports)
    return current.select(
        "job_id",
        "exported_at",
        "job_name",
        "creator_user_name",
        matching_clusters(F.col("settings"), modes).alias("matching_clusters"),
    ).where(F.col("matching_clusters") > 0)


def job_mode_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_mode_audit(read_raw(spark, data_dir, "job_exports"))


_CURRENT_SQL = """
e AS (SELECT DISTINCT ON (job_id, exported_at) * FROM job_exports),
c AS (SELECT * FROM e WHERE (job_id, exported_at) IN (SELECT (job_id, max(exported_at)) FROM e GROUP BY job_id))
"""

JOB_MODE_AUDIT_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """, m AS (SELECT job_id, exported_at, job_name, creator_user_name,
       CAST(coalesce(len(list_filter(settings.job_clusters,
            lambda x: x.new_cluster.data_security_mode IN ('SINGLE_USER', 'LEGACY_SINGLE_USER'))), 0) AS INTEGER)
       AS matching_clusters FROM c)
SELECT * FROM m WHERE matching_clusters > 0
"""
)


def job_cluster_modes(exports: DataFrame) -> DataFrame:
    """Job clusters and jobs per security mode over current definitions (NULL mode grouped)."""
    clusters = current_definitions(exports).select(
        "job_id", F.explode(F.col("settings.job_clusters")).alias("jc")
    ).where(F.col("jc.new_cluster").isNotNull())
    return clusters.groupBy(F.col("jc.new_cluster.data_security_mode").alias("data_security_mode")).agg(
        F.count(F.lit(1)).alias("clusters"), F.count_distinct("job_id").alias("jobs")
    )


def job_cluster_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_cluster_modes(read_raw(spark, data_dir, "job_exports"))


JOB_CLUSTER_MODES_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """, x AS (SELECT job_id, unnest(settings.job_clusters) AS jc FROM c)
SELECT jc.new_cluster.data_security_mode AS data_security_mode, count(*) AS clusters, count(DISTINCT job_id) AS jobs
FROM x WHERE jc.new_cluster IS NOT NULL GROUP BY 1
"""
)


def job_latest_settings(exports: DataFrame) -> DataFrame:
    """One row per job and cluster of its current definition (one NULL row when none)."""
    current = current_definitions(exports)
    exploded = current.select(
        "job_id",
        "exported_at",
        "job_name",
        F.posexplode_outer(F.col("settings.job_clusters")).alias("pos", "jc"),
    )
    return exploded.select(
        "job_id",
        "exported_at",
        "job_name",
        (F.col("pos") + 1).cast("int").alias("cluster_pos"),
        F.col("jc.job_cluster_key").alias("job_cluster_key"),
        F.col("jc.new_cluster.data_security_mode").alias("data_security_mode"),
        F.col("jc.new_cluster.spark_version").alias("spark_version"),
        F.col("jc.new_cluster.num_workers").alias("num_workers"),
    )


def job_latest_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_latest_settings(read_raw(spark, data_dir, "job_exports"))


JOB_LATEST_SETTINGS_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """, x AS (SELECT job_id, exported_at, job_name,
             CASE WHEN len(coalesce(settings.job_clusters, [])) = 0 THEN [NULL]
                  ELSE settings.job_clusters END AS jcs,
             CASE WHEN len(coalesce(settings.job_clusters, [])) = 0 THEN [NULL]
                  ELSE range(1, len(settings.job_clusters) + 1) END AS ps FROM c),
y AS (SELECT job_id, exported_at, job_name, unnest(jcs) AS jc, unnest(ps) AS pos FROM x)
SELECT job_id, exported_at, job_name, CAST(pos AS INTEGER) AS cluster_pos, jc.job_cluster_key AS job_cluster_key,
       jc.new_cluster.data_security_mode AS data_security_mode, jc.new_cluster.spark_version AS spark_version,
       jc.new_cluster.num_workers AS num_workers FROM y
"""
)
