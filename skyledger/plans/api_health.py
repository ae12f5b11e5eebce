"""Health metrics for the forecast API and hourly runs, computed from landed responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    from_json,
    lead,
    max_by,
    min_by,
    struct,
    to_json,
    try_divide,
    when,
)

from skyledger.functions import clock
from skyledger.functions import json_values as json
from skyledger.functions.evaluation import repartition_if_needed
from skyledger.plans.responses import is_ok, classify_responses, with_parsed_body

# Maps each reconciliation column to the outcomes it counts.
_OUTCOME_GROUPS = {
    "unknown_location": ("unknown_location",),
    "extract_failed": ("http_error", "bad_json"),
    "transform_dropped": ("bad_section", "bad_daily"),
    "load_failed": ("bad_value",),
    "loaded": ("loaded",),
}
_SECTIONS = {"root": "", "current": ".current", "daily": ".daily"}


def deduplicate_responses(responses: DataFrame, *column_names: str) -> DataFrame:
    """Select ``response_id`` and the given columns, dropping duplicate deliveries."""
    return responses.select("response_id", *column_names).distinct()


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Compute the error rate, latency and peak request rate for each run."""
    count_exprs = {
        "requests": count("*"),
        "errors": count_if(~is_ok()),
        "rate_limited": count_if(col("status") == 429),
        "unanswered": count_if(col("status").isNull()),
    }
    per_minute = (
        deduplicate_responses(
            responses, "run_at", "requested_at", "status", "elapsed_ms"
        )
        .groupBy("run_at", clock.slot("requested_at", clock.MINUTE))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum("elapsed_ms").alias("total_ms"),
            count("elapsed_ms").alias("timed"),
            F.max("elapsed_ms").alias("longest_ms"),
        )
    )
    return per_minute.groupBy("run_at").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        try_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_elapsed_ms"),
        F.max("longest_ms").alias("max_elapsed_ms"),
        F.max("requests").alias("peak_per_minute"),
    )


def run_reconciliation(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each run's responses by outcome, including dropped ones that the load counts omit."""
    count_exprs = {"responses": count("*")} | {
        name: count_if(col("outcome").isin(*outcomes))
        for name, outcomes in _OUTCOME_GROUPS.items()
    }
    per_location = (
        classify_responses(responses, locations)
        .groupBy("run_at", "city_key")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    per_run = per_location.groupBy("run_at").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        count_if(col("loaded") > 0).alias("locations_loaded"),
    )
    location_count = locations.agg(count("*")).scalar()
    return per_run.withColumn(
        "locations_missed", location_count - col("locations_loaded")
    )


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count retried and recovered polls, grouped by the status of the failed first attempt.

    A poll is all attempts for one city key in one run. A null ``first_status`` means no response.
    """
    polls = (
        deduplicate_responses(responses, "run_at", "city_key", "requested_at", "status")
        .groupBy("run_at", "city_key")
        .agg(
            min_by("status", struct("requested_at", "response_id")).alias("status"),
            count("*").alias("attempts"),
            F.min("requested_at").alias("started_at"),
            F.min(when(is_ok(), col("requested_at"))).alias("recovered_at"),
        )
    )
    recovery_seconds = clock.micros_between(
        "started_at", "recovered_at"
    ) / clock.to_micros(clock.SECOND)
    return (
        polls.filter(~is_ok())
        .groupBy(col("status").alias("first_status"))
        .agg(
            count("*").alias("polls"),
            count_if(col("attempts") > 1).alias("retried"),
            count("recovered_at").alias("recovered"),
            avg(recovery_seconds).alias("avg_recovery_seconds"),
        )
    )


def fetch_outages(responses: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find outages: at least ``min_runs`` consecutive runs with no successful request for a city.

    The window processes one row per city key and hourly run, regardless of request volume.
    """
    runs = (
        deduplicate_responses(responses, "city_key", "run_at", "status")
        .groupBy("city_key", "run_at")
        .agg(bool_or(is_ok()).alias("succeeded"), count("*").alias("requests"))
    )
    city_window = Window.partitionBy("city_key").orderBy("run_at")
    return (
        runs.withColumn("successes_before", count_if("succeeded").over(city_window))
        .withColumn("next_run", lead("run_at").over(city_window))
        .filter("NOT succeeded")
        .groupBy("city_key", "successes_before")
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            count("*").alias("failed_runs"),
            F.sum("requests").alias("failed_requests"),
            max_by("next_run", "run_at").alias("recovered_at"),
        )
        .filter(col("failed_runs") >= min_runs)
        .drop("successes_before")
    )


def payload_field_census(responses: DataFrame) -> DataFrame:
    """Profile payload fields by JSON type, with response counts and first and last runs seen.

    There are few distinct payload schemas, so responses are aggregated by schema before exploding.
    """
    section_types = (
        json.member_types(path).alias(name) for name, path in _SECTIONS.items()
    )
    schema_counts = (
        with_parsed_body(repartition_if_needed(responses).filter(is_ok()))
        .filter("document IS NOT NULL")
        .select("response_id", "run_at", to_json(struct(*section_types)).alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("n"),
            F.min("run_at").alias("first"),
            F.max("run_at").alias("last"),
        )
    )
    fields_by_section = from_json("shape", "map<string, map<string, string>>")
    return (
        schema_counts.select("*", explode(fields_by_section).alias("section", "fields"))
        .select("*", explode("fields").alias("field", "json_type"))
        .groupBy("section", "field", "json_type")
        .agg(
            F.sum("n").alias("responses"),
            F.min("first").alias("first_run"),
            F.max("last").alias("last_run"),
        )
    )
