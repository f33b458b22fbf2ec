"""Ingest saved feed responses and raw records into payloads, readings, rejects and window means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeflow.functions.json_values import type_of_compact_json
from hazeflow.jobs.collect import UNPUBLISHED_SCHEMA, publish_responses
from hazeflow.jobs.window_tables import rebuild_from_responses, open_window_table
from hazeflow.operators.payloads import (
    REJECT_SCHEMA,
    validate_records,
    select_readings,
    select_rejects,
)
from hazeflow.operators.records import decode_raw
from hazeflow.sources.journal import Journal
from hazeflow.sources.logs import FolderLog
from hazeflow.sources.stored_table import StoredTable
from hazeflow.sources.tables import POSITION_COLUMNS, read_table, ensure_parallelism
from hazeflow.sources.workspace import new_temp_folder


def window_mean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each city's half-hour mean AQI directly from the saved responses."""
    output_dir = new_temp_folder(spark, "window-means")
    table = open_window_table(output_dir / "means")
    quarantine = StoredTable(output_dir / "quarantine", REJECT_SCHEMA)
    rebuild_from_responses(read_table(spark, data_dir, "responses"), table, quarantine)
    return table.read()


def responses_to_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish saved response payloads to a raw log and return each record with its JSON type."""
    output_dir = new_temp_folder(spark, "raw-log")
    raw_log = FolderLog(output_dir / "raw")
    unpublished = Journal(output_dir / "unpublished", UNPUBLISHED_SCHEMA)
    publish_responses(
        read_table(spark, data_dir, "responses"), raw_log, unpublished, "saved"
    )
    json_type = type_of_compact_json(F.col("payload")).alias("json_type")
    return decode_raw(raw_log.read_at_origins()).select(
        *POSITION_COLUMNS, json_type, "payload"
    )


def aqi_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw records into readings keyed by city, in batch mode."""
    records = ensure_parallelism(read_table(spark, data_dir, "raw_records"))
    return select_readings(validate_records(records))


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that fail validation, along with their rejection reasons."""
    quarantine = StoredTable(new_temp_folder(spark, "quarantine"), REJECT_SCHEMA)
    records = ensure_parallelism(read_table(spark, data_dir, "raw_records"))
    quarantine.replace(select_rejects(validate_records(records)))
    return quarantine.read()
