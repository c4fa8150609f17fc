"""Explicit schemas for the observation record and every input table. No schema is inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Field order matters: the CSV archive has no header.
RECORD_SCHEMA = _struct(
    timestamp=DoubleType(),
    temperature=DoubleType(),
    weathercode=IntegerType(),
    is_day=IntegerType(),
    raw_time=StringType(),
)

LOCATED_RECORD_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField("location_id", LongType())]
)

# Fields of a response's current_weather object: the required fields, then the wind fields.
CURRENT_WEATHER_SCHEMA = _struct(
    temperature=DoubleType(),
    weathercode=IntegerType(),
    is_day=IntegerType(),
    time=StringType(),
)
WIND_SCHEMA = _struct(
    windspeed=DoubleType(), winddirection=DoubleType(), gusts=_struct(peak=DoubleType())
)

MESSAGE_SCHEMA = _struct(
    msg_offset=LongType(),
    msg_partition=LongType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    appended_at=TimestampType(),
)

TABLE_SCHEMAS = {
    "locations": _struct(
        location_id=LongType(), latitude=StringType(), longitude=StringType()
    ),
    "responses": _struct(
        response_id=LongType(),
        location_id=LongType(),
        run_at=TimestampType(),
        attempt=IntegerType(),
        status_code=IntegerType(),
        body=StringType(),
        error_text=StringType(),
        fetched_at=TimestampType(),
    ),
    "messages": MESSAGE_SCHEMA,
    "observations": _struct(
        location_id=LongType(),
        ingest_ts=DoubleType(),
        temperature=DoubleType(),
        weathercode=IntegerType(),
        is_day=IntegerType(),
        raw_time=StringType(),
    ),
    "archive_files": _struct(
        file_name=StringType(), modified_at=TimestampType(), csv_text=StringType()
    ),
    "archive_commits": _struct(
        file_name=StringType(), batch_id=LongType(), size_bytes=LongType()
    ),
    "weather_codes": _struct(
        weathercode=LongType(),
        condition_name=StringType(),
        condition_group=StringType(),
        is_wet=BooleanType(),
        severity=IntegerType(),
    ),
}
