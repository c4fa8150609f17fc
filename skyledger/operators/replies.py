"""Classify weather service responses and parse the valid ones into observation records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.functions import json_values
from skyledger.functions.clock import to_epoch_seconds
from skyledger.functions.logic import all_of, let
from skyledger.operators.frames import built_once, with_fields
from skyledger.schemas import CURRENT_WEATHER_SCHEMA, RECORD_SCHEMA, WIND_SCHEMA

OK = "ok"

# Outcomes where the response violates the service's schema, as opposed to containing no data.
CRASH_OUTCOMES = ("bad_shape", "missing_field")

WIND_COLUMNS = ("windspeed", "winddirection", "gust_peak")


def classify_responses(responses: DataFrame, with_wind: bool = False) -> DataFrame:
    """Add each response's ``outcome`` and, if ``ok``, its record timestamped with the fetch time.

    The first matching rule determines the outcome:

    ======================  ==========================================================
    ``network_error``       the status code is null
    ``http_error``          the status code is not exactly 200
    ``invalid_json``        the body is not exactly one JSON value
    ``bad_shape``           the body is not an object
    ``no_current_weather``  ``current_weather`` is absent, null, false, zero or empty
    ``bad_shape``           ``current_weather`` is not an object
    ``missing_field``       a required key is absent (a null value counts as present)
    ``ok``                  anything else; values are not validated
    ======================  ==========================================================
    """
    parsed, classification = _classification_steps(with_wind)
    classified = with_fields(responses, classification, _parsed=parsed)
    timestamp = F.when(is_accepted(), to_epoch_seconds(F.col("fetched_at"))).alias(
        "timestamp"
    )
    flattened = classified.select(*responses.columns, "outcome", timestamp, "weather.*")
    if with_wind:
        flattened = flattened.withColumn("gust_peak", F.col("gusts.peak")).drop("gusts")
    return flattened.withColumnRenamed("time", "raw_time")


def is_success(status_code: Column) -> Column:
    """Return whether the status is 200. Other 2xx responses carry no reliable reading."""
    return status_code == 200


def is_accepted() -> Column:
    """Return whether a classified response yields a record."""
    return F.col("outcome") == OK


def has_required_keys(members: Column) -> Column:
    """Return whether ``current_weather`` has all the keys required to build a record."""
    return all_of(
        json_values.has_member(members, key) for key in CURRENT_WEATHER_SCHEMA.names
    )


def extract_weather_members(body: Column) -> Column:
    """Return all ``current_weather`` members, including unknown ones, or null if not an object."""
    return let(
        json_values.parse_single_object(body),
        lambda document: json_values.parse_nested_object(
            json_values.get_member(document, "current_weather")
        ),
    )


def deduplicate_responses(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``response_id`` and the given columns, dropping duplicate log entries.

    Rows with the same id are exact duplicates, so it is safe to project first, which keeps
    response bodies out of the shuffle.
    """
    return responses.select("response_id", *columns).distinct()


def get_distinct_accepted_responses(
    responses: DataFrame, *columns: Column | str, with_wind: bool = False
) -> DataFrame:
    """Return ``response_id`` and the given columns for each distinct accepted response."""
    return deduplicate_responses(
        classify_responses(responses, with_wind).filter(is_accepted()), *columns
    )


def resolve_final_attempts(classified: DataFrame) -> DataFrame:
    """Return the final attempt and its record for each location and scheduled run.

    Only ``CRASH_OUTCOMES`` are retried, and only once. ``state`` is ``published`` for an accepted
    response, ``failed`` for a crash outcome and ``skipped`` otherwise. Runs with no first attempt
    are ignored.
    """
    response = F.struct("response_id", "attempt", "outcome", *RECORD_SCHEMA.names)
    runs = classified.groupBy("location_id", "run_at").agg(
        F.min(F.when(F.col("attempt") == 1, response)).alias("first"),
        F.min(F.when(F.col("attempt") == 2, response)).alias("retry"),
    )
    final_attempt = F.coalesce(
        F.when(F.col("first.outcome").isin(*CRASH_OUTCOMES), F.col("retry")), "first"
    )
    state = (
        F.when(is_accepted(), "published")
        .when(F.col("outcome").isin(*CRASH_OUTCOMES), "failed")
        .otherwise("skipped")
    )
    return (
        runs.filter(F.col("first").isNotNull())
        .select("location_id", "run_at", final_attempt.alias("deciding"))
        .select("location_id", "run_at", "deciding.*")
        .withColumn("state", state)
    )


@built_once
def _classification_steps(with_wind: bool) -> tuple[Column, Column]:
    """Return the typed parse (the fast path) and a struct of ``outcome`` and ``weather``."""
    weather_schema = StructType(
        [*CURRENT_WEATHER_SCHEMA, *(WIND_SCHEMA if with_wind else [])]
    )
    status, body = F.col("status_code"), F.col("body")

    def build_result(outcome: str, weather: Column | None = None) -> Column:
        return F.struct(
            F.lit(outcome).alias("outcome"), F.lit(weather).alias("weather")
        )

    def classify_weather(members: Column) -> Column:
        return (
            F.when(members.isNull(), build_result("bad_shape"))
            .when(~has_required_keys(members), build_result("missing_field"))
            .otherwise(
                build_result(OK, json_values.read_fields(members, weather_schema))
            )
        )

    def classify_document(document: Column) -> Column:
        current_weather = json_values.get_member(document, "current_weather")
        return (
            F.when(
                document.isNull() & json_values.is_single_json_value(body),
                build_result("bad_shape"),
            )
            .when(document.isNull(), build_result("invalid_json"))
            .when(
                json_values.is_empty(current_weather),
                build_result("no_current_weather"),
            )
            .otherwise(
                let(json_values.parse_nested_object(current_weather), classify_weather)
            )
        )

    body_schema = StructType([StructField("current_weather", weather_schema)])
    parsed_weather = json_values.null_unless_valid_single_object(
        F.col("_parsed"), body, body_schema
    )["current_weather"]
    is_complete = all_of(
        parsed_weather[key].isNotNull() for key in CURRENT_WEATHER_SCHEMA.names
    )
    classification = (
        F.when(status.isNull(), build_result("network_error"))
        .when(~is_success(status), build_result("http_error"))
        .when(is_complete, build_result(OK, parsed_weather))
        .otherwise(let(json_values.parse_single_object(body), classify_document))
    )
    return (
        F.when(
            is_success(status), json_values.parse_typed_single_object(body, body_schema)
        ),
        classification,
    )
