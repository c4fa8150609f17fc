"""Recover missing data and repair malformed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.audits import audit_publishes
from skyledger.functions.clock import (
    is_ingest_time_consistent,
    format_minute,
    seconds_to_micros,
    epoch_seconds_to_minute,
    parse_wall_clock_minute,
)
from skyledger.functions.logic import is_not_true
from skyledger.jobs.ingest import publish_records
from skyledger.operators.frames import with_fields
from skyledger.operators.locations import is_in_range, parse_coordinates
from skyledger.operators.messages import POSITION_COLUMNS, decode
from skyledger.operators.readings import with_minute
from skyledger.operators.replies import classify_responses, is_accepted
from skyledger.operators.skew import salted_join
from skyledger.schemas import LOCATED_RECORD_SCHEMA, RECORD_SCHEMA
from skyledger.sources.topics import Topic
from skyledger.sources.workspace import materialize

# Nonstandard time formats: wall-clock patterns mapped to raw_time replacements, then instants.
_WALL_CLOCK_FORMATS = {
    r"^\s*(\d{4}-\d\d-\d\d)[T\s](\d\d:\d\d)(?::\d\d)?\s*\z": "$1T$2",
    r"^(\d\d)/(\d\d)/(\d{4}), (\d\d:\d\d)\z": "$3-$2-$1T$4",
    r'^\{"local":"([^"]*)"\}\z': "$1",
}
_OFFSET_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d)(?::\d\d)?(Z|[-+]\d\d:\d\d)\z"
_EPOCH_SECONDS_PATTERN = r"^\d{10}\z"

_DEGREES_PATTERN = r"\d+(?:\.\d+)?"


def republish_missing_records(responses: DataFrame, topic: Topic) -> DataFrame:
    """Publish the accepted replies that are missing from the topic, and return their records.

    A run is logged after it publishes, so no logged reply is still in flight. Replies older than
    the oldest retained message are skipped, since their messages may simply have expired.
    """
    messages = topic.read()
    audited = audit_publishes(
        responses, messages, keep=("fetched_at", *RECORD_SCHEMA.names)
    )
    is_retained = F.col("fetched_at") >= messages.select(F.min("appended_at")).scalar()
    missing = audited.filter((F.col("copies") == 0) & is_retained).select(
        LOCATED_RECORD_SCHEMA.names
    )
    missing = materialize(missing)
    if not missing.isEmpty():
        publish_records(missing, topic)
    return missing


def resolve_message_locations(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve ``location_id`` for timestamped messages that lack it, as older producers omit it.

    Messages are joined to the fetch log on fetch time, temperature and ``raw_time``. ``state`` is
    ``located``, ``ambiguous`` if replies for several locations match, or ``unmatched``.
    """
    fetched_us = seconds_to_micros(F.col("timestamp")).alias("fetched_us")
    fingerprint = F.struct(fetched_us, "temperature", "raw_time").alias("fingerprint")
    location_lookup = (
        classify_responses(responses)
        .filter(is_accepted())
        .groupBy(fingerprint)
        .agg(
            F.min("location_id").alias("lowest"), F.max("location_id").alias("highest")
        )
    )
    unresolved = materialize(
        decode(
            messages,
            ("location_id", "timestamp", "temperature", "raw_time"),
            keep=POSITION_COLUMNS,
        )
        .filter(F.col("location_id").isNull() & F.col("timestamp").isNotNull())
        .select(*POSITION_COLUMNS, fingerprint)
    )
    is_unique = F.col("lowest") == F.col("highest")
    state = (
        F.when(is_unique, "located")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
    )
    return salted_join(
        unresolved, location_lookup, ["fingerprint"], F.col("msg_offset"), "left"
    ).select(
        *POSITION_COLUMNS,
        F.when(is_unique, F.col("lowest")).alias("location_id"),
        state.alias("state"),
    )


def repair_times(observations: DataFrame) -> DataFrame:
    """Return the archive rows with repairable times, adding ``fixed_ingest_ts`` and ``fixed_time``.

    A nonstandard ``raw_time`` is normalised, and an ``ingest_ts`` in milliseconds is converted to
    seconds. A repair is accepted only if the two are then consistent, which rules out misparses
    such as a swapped day and month.
    """
    ingest_ts = F.col("ingest_ts")
    minute = F.col("minute")
    inconsistent = with_minute(observations).filter(
        is_not_true(is_ingest_time_consistent(ingest_ts, minute))
    )
    parsed_time = F.struct(
        F.coalesce(minute, _parse_nonstandard_time(F.col("raw_time"))).alias("guess")
    )
    ts_candidates = [
        F.when(is_ingest_time_consistent(ts, F.col("guess")), ts)
        for ts in (ingest_ts, ingest_ts / 1000)
    ]
    return (
        with_fields(inconsistent, parsed_time)
        .withColumn("fixed_ingest_ts", F.coalesce(*ts_candidates))
        .filter(F.col("fixed_ingest_ts").isNotNull())
        .withColumn("fixed_time", format_minute(F.col("guess")))
        .drop("minute", "guess")
    )


def repair_coordinates(locations: DataFrame) -> DataFrame:
    """Return the locations with repairable coordinates, with corrected ``lat`` and ``lon``.

    Handles padding, decimal commas, exponents, the Unicode minus sign, degrees with a compass
    letter (O is Spanish for west), and a whole query string pasted in as the latitude.
    """
    query_parts = F.split("latitude", "&longitude=", 2)
    latitude = F.when(F.col("longitude").isNull(), query_parts[0]).otherwise(
        F.col("latitude")
    )
    longitude = F.coalesce("longitude", F.get(query_parts, 1))
    repaired_cols = {
        "lat": _parse_degrees(latitude, "N", "S"),
        "lon": _parse_degrees(longitude, "E", "WO"),
    }
    invalid_locations = parse_coordinates(locations).filter(is_not_true(is_in_range()))
    return invalid_locations.withColumns(repaired_cols).filter(is_in_range())


def _parse_nonstandard_time(text: Column) -> Column:
    wall_clock_minutes = [
        parse_wall_clock_minute(F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in _WALL_CLOCK_FORMATS.items()
    ]
    instant = F.regexp_replace(text, _OFFSET_TIMESTAMP_PATTERN, "$1:00$2").try_cast(
        "timestamp"
    )
    seconds = F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), F.unix_seconds(instant))
    seconds = seconds.when(text.rlike(_EPOCH_SECONDS_PATTERN), text.try_cast("long"))
    return F.coalesce(*wall_clock_minutes, epoch_seconds_to_minute(seconds))


def _parse_degrees(
    raw_value: Column, positive_suffixes: str, negative_suffixes: str
) -> Column:
    text = F.translate(F.trim(raw_value), ",\N{MINUS SIGN}", ".-")

    def extract_number(pattern: str) -> Column:
        return F.regexp_extract(text, rf"^{pattern}\z", 1).try_cast("double")

    return F.coalesce(
        extract_number(rf"([-+]?{_DEGREES_PATTERN}(?:[eE][-+]?\d+)?)°?"),
        extract_number(rf"({_DEGREES_PATTERN})° ?[{positive_suffixes}]"),
        -extract_number(rf"({_DEGREES_PATTERN})° ?[{negative_suffixes}]"),
    )
