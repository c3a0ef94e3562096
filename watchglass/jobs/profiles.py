"""Streaming job that maintains one profile per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from watchglass.jobs.alerting import make_sanctioned_names_reader
from watchglass.jobs.result import JobResult, finish_job
from watchglass.operators import profiles, risk
from watchglass.operators.mentions import dated
from watchglass.operators.screening import flag_sanctioned
from watchglass.sinks.keyed import KeyedTable
from watchglass.streaming.runner import LIVE_SETTINGS, StreamJob, StreamSettings


def update_profiles(
    spark: SparkSession,
    mentions: str,
    complaints: str,
    listings: str,
    out: str,
    settings: StreamSettings = LIVE_SETTINGS,
) -> JobResult:
    """Update each entity's counts as rows arrive, and add its risk factors as each daily window closes.

    A late mention is included in the profile counts, but not in the risk factors for its day.
    """
    read_names = make_sanctioned_names_reader(spark, listings)
    job = StreamJob(spark, out, settings)
    model = risk.RiskModel()
    table = KeyedTable(
        spark,
        f"{out}/entity_profiles",
        profiles.PARTIAL_PROFILE_SCHEMA,
        ["entity"],
        profiles.merge_parts,
    )

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        names_df = read_names()
        is_daily_row = col("day").isNotNull()
        factors_df = profiles.build_factor_partials(
            risk.score_daily_counts(
                batch_df.where(is_daily_row).select("day.*"), names_df, model
            )
        )
        partials_df = batch_df.where(~is_daily_row).unionByName(
            factors_df, allowMissingColumns=True
        )
        updates_df = profiles.merge_parts(
            partials_df.withColumn("is_listed", lit(False))
        )
        return {
            "profiles": table.upsert(
                flag_sanctioned(updates_df.drop("is_listed"), names_df), batch_id
            )
        }

    mentions_df = dated(job.feed(mentions, "mentions", order=col("timestamp_ms")))
    daily_df = risk.aggregate_daily_counts(
        job.in_event_time(mentions_df), model
    ).select(struct("*").alias("day"))
    activity_df = profiles.build_activity_partials(
        mentions_df, job.feed(complaints, "complaints")
    )
    job.each_close(
        "profiles",
        daily_df.unionByName(activity_df, allowMissingColumns=True),
        model.window_ms,
        upsert_profiles,
        mentions_df,
    )
    metrics = job.run()
    return finish_job(profiles.finalize_profiles(table.read()), metrics)
