"""Plans that recover missing or malformed data without modifying their input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.substitutes import NUM_DONORS, impute_missing_readings
from skyledger.jobs import repairs
from skyledger.plans import inputs
from skyledger.sources.files import StoragePath
from skyledger.sources.tables import read_table
from skyledger.sources.topics import DEFAULT_TOPIC, open_topic
from skyledger.sources.workspace import resolve_work_dir


def republish_lost_replies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    broker: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Republish accepted responses that are missing from the topic and return the added records.

    Without a ``broker`` this is a dry run: it publishes to a copy of the ``messages`` extract in
    ``work_dir`` and excludes responses fetched after the extract was taken.
    """
    responses = read_table(spark, data_dir, "responses")
    if not broker:
        broker = f"{resolve_work_dir(spark, work_dir)}/broker"
        extract = open_topic(spark, inputs.broker(data_dir), topic).read()
        StoragePath(spark, broker).add_table("extract", extract)
        cutoff_micros = extract.select(F.unix_micros(F.max("appended_at"))).first()[0]
        responses = responses.filter(
            F.unix_micros("fetched_at") <= F.lit(cutoff_micros)
        )
    return repairs.republish_missing_records(
        responses, open_topic(spark, broker, topic)
    )


def locate_old_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the fetch log to resolve the location of each message published without one."""
    messages = inputs.open_weather_topic(spark, data_dir).read()
    return repairs.resolve_message_locations(
        messages, read_table(spark, data_dir, "responses")
    )


def repair_observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive rows whose malformed time or millisecond timestamp can be repaired."""
    return repairs.repair_times(read_table(spark, data_dir, "observations"))


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for coordinates that are invalid because of data entry errors."""
    return repairs.repair_coordinates(read_table(spark, data_dir, "locations"))


def substitute_missed_readings(
    spark: SparkSession, data_dir: str, neighbour_table: str | None = None
) -> DataFrame:
    """Impute each missed run's temperature from the nearest locations, or report why it failed."""
    donors = inputs.load_or_compute_neighbours(
        spark, data_dir, neighbour_table, NUM_DONORS
    )
    return impute_missing_readings(inputs.readings(spark, data_dir), donors)
