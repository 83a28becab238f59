"""Input tables and their explicit schemas. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import configure

# Spark config key for the maximum input bytes per streaming micro-batch.
BATCH_BYTES_KEY = "spark.sunledger.stream.batchBytes"


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet input with a fixed schema. A path may be a single file or a directory, which is read recursively."""

    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all rows at ``path``."""
        return (
            configure(spark)
            .read.schema(self.schema)
            .parquet(path, recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Stream files from ``input_dir`` as they arrive, processing any backlog in size-limited micro-batches."""
        reader = configure(spark).readStream.option(
            "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_KEY, str(64 << 30))
        )
        return reader.schema(self.schema).parquet(input_dir, recursiveFileLookup=True)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this source from ``data_dir``, the directory containing all inputs."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")


# Per-site configuration; ``site_id`` is unique.
SITES = ParquetSource(
    "sites",
    "site_id bigint, site_name string, latitude double, longitude double, timezone string,"
    " past_hours int, forecast_hours int",
)

# Device registry; ``device_id`` is unique.
DEVICES = ParquetSource(
    "devices", "device_id bigint, site_id bigint, device_type string, rated_w double"
)

# Known weather variables with their units and inclusive bounds.
VARIABLES = ParquetSource(
    "meteo_variables",
    "variable_name string, unit string, min_value double, max_value double",
)

# Weather service call log. Rows with the same ``fetch_id`` are duplicates.
PAYLOADS = ParquetSource(
    "meteo_payloads",
    "fetch_id bigint, latitude double, longitude double, fetched_at timestamp, landed_at timestamp,"
    " attempt int, http_status int, payload string",
)

# Batches of flattened readings staged for loading. Rows with the same ``ingest_seq`` are duplicates.
READINGS = ParquetSource(
    "meteo_readings",
    "ingest_seq bigint, batch_id bigint, timestamp_utc timestamp, latitude double, longitude double,"
    " variable_name string, value double, unit string, ingested_at timestamp",
)

# Snapshot of bronze weather: one row per timestamp, location and variable.
STORED_WEATHER = ParquetSource(
    "meteo_raw",
    "id bigint, timestamp_utc timestamp, latitude double, longitude double, variable_name string,"
    " value double, unit string, ingested_at timestamp",
)

# Raw 15-minute plant telemetry feed. Rows with the same ``ingest_seq`` are duplicates.
TELEMETRY = ParquetSource(
    "plant_telemetry",
    "ingest_seq bigint, site_id bigint, device_id bigint, timestamp_utc timestamp, metric string,"
    " value double, ingested_at timestamp",
)

# Daily production forecasts from an external provider, possibly several per site and day.
ISSUED_FORECASTS = ParquetSource(
    "issued_forecasts",
    "forecast_id bigint, site_id bigint, date_day date, issued_at timestamp, issued_kwh double",
)

# Plant service call log. Rows with the same ``call_id`` are duplicates.
PLANT_LOG = ParquetSource(
    "plant_payloads",
    "call_id bigint, site_id bigint, device_id bigint, date_day date, fetched_at timestamp, http_status int,"
    " payload string",
)

# Battery registry; ``site_id`` is unique.
BATTERIES = ParquetSource("batteries", "site_id bigint, capacity_kwh double")

ALL_SOURCES = (
    SITES,
    DEVICES,
    VARIABLES,
    PAYLOADS,
    READINGS,
    STORED_WEATHER,
    TELEMETRY,
    ISSUED_FORECASTS,
    PLANT_LOG,
    BATTERIES,
)
