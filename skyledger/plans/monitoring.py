"""Plans that monitor the health of the weather service, the topic, the archive and each feed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import audits, estimates, fetch_log, quality
from skyledger.plans import inputs
from skyledger.sources.tables import read_table

# Default date range in which scheduled runs are expected.
FIRST_DAY = "2025-05-15"
LAST_DAY = "2025-07-14"


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an archive with its commit log to find uncommitted, missing and modified files."""
    return audits.audit_files(
        *inputs.read_tables(spark, data_dir, "archive_files", "archive_commits")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, offset gaps and duplicate messages for each topic partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "messages"))


def publish_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted responses that are missing from the topic or were published more than once."""
    messages = inputs.open_weather_topic(spark, data_dir).read()
    return audits.audit_publishes(read_table(spark, data_dir, "responses"), messages)


def approx_heavy_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter locations by message volume, using bounded memory."""
    return estimates.find_heavy_hitter_locations(
        inputs.open_weather_topic(spark, data_dir).read()
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetches that pass each ingest check per day, to show where data is lost."""
    return fetch_log.compute_ingest_funnel(read_table(spark, data_dir, "responses"))


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of response payloads by day to detect schema drift."""
    return fetch_log.profile_payload_schema(read_table(spark, data_dir, "responses"))


def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly fetch outcomes and latency."""
    return fetch_log.compute_hourly_health(read_table(spark, data_dir, "responses"))


def location_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which every fetch for a location failed."""
    return fetch_log.detect_outages(read_table(spark, data_dir, "responses"))


def failed_fetch_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed fetch to its location's last successful response, if at most a day old."""
    return fetch_log.find_fallback_responses(read_table(spark, data_dir, "responses"))


def missed_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
) -> DataFrame:
    """Check the archive against the twice-daily schedule for every listed location."""
    schedule = quality.Schedule.twice_daily(first_day, last_day)
    locations, observations = inputs.read_tables(
        spark, data_dir, "locations", "observations"
    )
    return quality.missed_runs(locations, observations, schedule)


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, duplicate and out-of-range archive rows for each location."""
    table_names = ("observations", "locations", "weather_codes")
    return quality.count_row_errors(*inputs.read_tables(spark, data_dir, *table_names))


def stuck_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose temperature stayed constant while the observation time advanced."""
    return quality.detect_stuck_temperatures(inputs.readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag single readings that deviate sharply from both the previous and the next reading."""
    return quality.detect_spikes(inputs.readings(spark, data_dir))


def neighbour_check(
    spark: SparkSession, data_dir: str, neighbour_table: str | None = None
) -> DataFrame:
    """Flag readings that are outliers relative to nearby locations at the same time."""
    search_limits = quality.NUM_NEIGHBOURS, quality.NEIGHBOUR_RADIUS_METRES
    neighbours = inputs.load_or_compute_neighbours(
        spark, data_dir, neighbour_table, *search_limits
    )
    return quality.detect_spatial_outliers(inputs.readings(spark, data_dir), neighbours)
