"""The input tables and their declared schemas.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeflow.sources.files import Folder

# A row's log partition, offset and publish time. Arrival order is ``seq`` within a
# ``log_partition``; ``ts`` can have ties and be out of order.
POSITION_COLUMNS = ("log_partition", "seq", "ts")
POSITION_SCHEMA = "log_partition bigint, seq bigint, ts timestamp"

# Total ordering by publish time, with partition and offset as tiebreakers.
TIME_ORDER = ("ts", "log_partition", "seq")

STATION_SCHEMA = "station string"
RESPONSE_SCHEMA = f"{POSITION_SCHEMA}, station string, body string, error_text string"
RECORD_SCHEMA = f"{POSITION_SCHEMA}, record_key binary, record_value binary"
READING_SCHEMA = f"{POSITION_SCHEMA}, city string, aqi double"
COMMIT_SCHEMA = (
    "commit_id bigint, ts timestamp, consumer string, "
    "log_name string, log_partition bigint, next_seq bigint"
)

SCHEMAS = {
    "stations": STATION_SCHEMA,
    "responses": RESPONSE_SCHEMA,
    "raw_records": RECORD_SCHEMA,
    "city_records": RECORD_SCHEMA,
    "mean_records": RECORD_SCHEMA,
    "readings": READING_SCHEMA,
    "run_raw_records": RECORD_SCHEMA,
    "run_city_records": RECORD_SCHEMA,
    "run_mean_records": RECORD_SCHEMA,
    "run_commits": COMMIT_SCHEMA,
}


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of table ``name`` under ``data_dir``."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_parquet(get_table_folder(spark, data_dir, name), SCHEMAS[name])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition log rows across all cores for CPU-heavy work such as JSON parsing.

    Payloads compress so well that a few file splits can take minutes to parse. Input that already
    has enough splits, as any large table does, is not shuffled. Results are the same either way,
    since logs order their own records.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, "log_partition", "seq")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` in ``data_dir`` from the beginning."""
    return stream_parquet(get_table_folder(spark, data_dir, name), SCHEMAS[name])


def read_parquet(folder: Folder, schema: str) -> DataFrame:
    """Read the columns declared in ``schema`` from all Parquet files under ``folder``."""
    struct_type = StructType.fromDDL(schema)
    return (
        folder.spark.read.schema(struct_type)
        .parquet(folder.path)
        .select(*struct_type.names)
    )


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the Parquet files under zero or more folders, without partition discovery."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def stream_parquet(
    folder: Folder, schema: str | StructType, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files under ``folder``."""
    path = folder.path
    if folder.is_file():
        # The file source accepts a folder or a glob, but not the path of a single file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = folder.spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema).fields
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*columns).filter(F.lit(False))
