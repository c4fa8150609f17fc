"""Health reports for the weather service and each feed, derived from the fetch log."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    to_utc_date,
    truncate_to_utc_hour,
    parse_wall_clock_minute,
)
from skyledger.functions.json_values import json_type, get_member_names
from skyledger.functions.logic import let
from skyledger.functions.measures import is_plausible
from skyledger.operators.frames import with_fields
from skyledger.operators.ranks import with_rank_range
from skyledger.operators.replies import (
    classify_responses,
    is_accepted,
    is_success,
    deduplicate_responses,
    extract_weather_members,
)
from skyledger.operators.sequences import collapse_runs, latest_offer, with_even_slabs
from skyledger.operators.skew import Measure
from skyledger.sources.workspace import materialize

MIN_OUTAGE_FAILURES = 3
MAX_FALLBACK_SECONDS = 24 * 3600


def compute_ingest_funnel(responses: DataFrame) -> DataFrame:
    """Count the fetches that pass each successive ingest check, per UTC day."""
    outcome = F.col("outcome")
    failures_by_check = {
        "answered": ["network_error"],
        "status_200": ["http_error"],
        "valid_json": ["invalid_json"],
        "with_weather": ["no_current_weather", "bad_shape"],
        "with_all_keys": ["missing_field"],
    }
    pass_counts = [
        F.count_if(~outcome.isin(failed_outcomes)).alias(check)
        for check, failed_outcomes in zip(
            failures_by_check, accumulate(failures_by_check.values())
        )
    ]
    is_usable = (
        is_plausible(F.col("temperature"))
        & parse_wall_clock_minute(F.col("raw_time")).isNotNull()
    )
    fetch_date = to_utc_date(F.col("fetched_at")).alias("fetch_date")
    return (
        deduplicate_responses(
            classify_responses(responses),
            fetch_date,
            outcome,
            is_usable.alias("is_usable"),
        )
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("attempts"),
            *pass_counts,
            F.count_if("is_usable").alias("usable")
        )
    )


def profile_payload_schema(responses: DataFrame) -> DataFrame:
    """Count responses per day, ``current_weather`` key and JSON type.

    Responses are pre-aggregated by schema. There are few distinct schemas, so the explode is cheap.
    """

    def infer_schema(members: Column) -> Column:
        types = F.transform(F.map_values(members), json_type)
        return F.struct(get_member_names(members).alias("names"), types.alias("types"))

    successes = responses.filter(is_success(F.col("status_code")))
    with_schema = with_fields(
        successes, let(extract_weather_members(F.col("body")), infer_schema)
    )
    schema_counts = materialize(
        deduplicate_responses(
            with_schema.filter(F.col("names").isNotNull()),
            "fetched_at",
            "names",
            "types",
        )
        .groupBy(to_utc_date(F.col("fetched_at")).alias("fetch_date"), "names", "types")
        .agg(F.count("*").alias("replies"), F.min("fetched_at").alias("first_seen_at"))
    )
    daily_totals = schema_counts.groupBy("fetch_date").agg(
        F.sum("replies").alias("total")
    )
    last_occurrence_index = -F.array_position(
        F.reverse("names"), F.col("field_name")
    ).cast("int")
    return (
        schema_counts.withColumn("field_name", F.explode(F.array_distinct("names")))
        .withColumn("json_type", F.element_at("types", last_occurrence_index))
        .groupBy("fetch_date", "field_name", "json_type")
        .agg(
            F.sum("replies").alias("replies"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        .join(daily_totals, "fetch_date")
        .withColumn("share", F.col("replies") / F.col("total"))
        .select(
            "fetch_date", "field_name", "json_type", "replies", "share", "first_seen_at"
        )
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Compute attempt counts and exact p95 latency per hour and outcome."""
    group_keys = ["run_hour", "outcome"]
    attempts = deduplicate_responses(
        classify_responses(responses),
        truncate_to_utc_hour(F.col("run_at")).alias("run_hour"),
        "outcome",
        "location_id",
        "attempt",
        (F.unix_micros("fetched_at") - F.unix_micros("run_at")).alias("micros"),
    ).transform(materialize)
    attempt_counts = attempts.groupBy(group_keys).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_distinct("location_id").alias("locations"),
    )
    latency_counts = attempts.groupBy(*group_keys, "micros").count()
    latency_bucket = floor_div(F.col("micros"), MICROS_PER_SECOND // 4)
    ranked = with_rank_range(
        latency_counts, group_keys, "micros", bucket=latency_bucket
    )
    p95_rank = F.expr("(95 * group_size + 99) div 100")
    last_rank = F.col("last_rank")
    p95_latency = ranked.filter(
        (last_rank - F.col("count") < p95_rank) & (p95_rank <= last_rank)
    ).select(*group_keys, (F.col("micros") / MICROS_PER_SECOND).alias("p95_seconds"))
    share = F.col("attempts") / F.sum("attempts").over(Window.partitionBy("run_hour"))
    return attempt_counts.withColumn("share", share).join(p95_latency, group_keys)


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find runs of at least three consecutive failed fetches per location, with recovery times."""
    attempts = deduplicate_responses(
        classify_responses(responses),
        "location_id",
        "fetched_at",
        (~is_accepted()).alias("failed"),
        F.col("status_code").isNull().cast("int").alias("network_error"),
    )
    runs = collapse_runs(
        with_even_slabs(materialize(attempts), "fetched_at"),
        position=F.struct("fetched_at", "response_id"),
        slab=F.col("time_slab"),
        label=F.col("failed"),
        measures={"network_errors": Measure(F.col("network_error"), F.sum)},
        keep=F.col("label") & (F.col("length") >= MIN_OUTAGE_FAILURES),
    )
    return runs.select(
        "location_id",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"),
        F.col("length").alias("failures"),
        "network_errors",
        F.col("next.first.fetched_at").alias("recovered_at"),
    )


def find_fallback_responses(responses: DataFrame) -> DataFrame:
    """Match each failed fetch to its location's latest accepted response in the prior 24 hours.

    The fallback columns are null if there is no such response.
    """
    columns = (
        "location_id",
        "fetched_at",
        "temperature",
        is_accepted().alias("accepted"),
    )
    attempts = materialize(
        deduplicate_responses(classify_responses(responses), *columns)
    )
    failures = latest_offer(
        with_even_slabs(attempts, "fetched_at"),
        position=F.col("fetched_at"),
        slab=F.col("time_slab"),
        offer=F.when(
            F.col("accepted"), F.struct("fetched_at", "response_id", "temperature")
        ),
    )
    age_seconds = (
        F.unix_micros("fetched_at") - F.unix_micros("offer.fetched_at")
    ) / MICROS_PER_SECOND
    is_fresh = age_seconds <= MAX_FALLBACK_SECONDS
    return failures.select(
        "response_id",
        "location_id",
        F.when(is_fresh, F.col("offer.response_id")).alias("fallback_id"),
        F.when(is_fresh, age_seconds).alias("age_seconds"),
        F.when(is_fresh, F.col("offer.temperature")).alias("temperature"),
    )
