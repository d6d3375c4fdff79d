"""Column names and schemas shared by every job."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DAY_COLUMN = "d"

# Device identifiers, in order of preference.
IDENTIFIER_FIELDS = ("ios_ifa", "android_id", "open_udid")
# The traffic source a device is attributed to. A missing network means organic traffic.
SOURCE_FIELDS = ("network_id", "site_id")
LABEL_FIELDS = ("event_name", "event_type", "event_annotation")
EVENT_FIELDS = (
    "app_id",
    *SOURCE_FIELDS,
    *IDENTIFIER_FIELDS,
    *LABEL_FIELDS,
    "timestamp",
)

DEVICE_KEY = ("app_id", "device_id")
DEVICE_SOURCE_KEY = (*DEVICE_KEY, *SOURCE_FIELDS)
APP_NETWORK_KEY = ("app_id", "network_id")
EVENT_KEY = ("app_id", "network_id", "device_id", *LABEL_FIELDS)

FLAGS = ("ret_24h", "ret_48h", "ret_72h")
RETENTION_FIELDS = (*DEVICE_SOURCE_KEY, *FLAGS)


def _struct_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


EVENT_SCHEMA = StructType(_struct_fields(StringType(), *EVENT_FIELDS))
LOG_SCHEMA = StructType(EVENT_SCHEMA.fields + _struct_fields(DateType(), DAY_COLUMN))

RETENTION_SCHEMA = StructType(
    _struct_fields(StringType(), *DEVICE_SOURCE_KEY)
    + _struct_fields(IntegerType(), *FLAGS)
)
RETENTION_MASK_SCHEMA = StructType(
    _struct_fields(StringType(), *DEVICE_SOURCE_KEY)
    + _struct_fields(IntegerType(), "mask")
)
RECURRENCE_SCHEMA = StructType(
    _struct_fields(StringType(), *EVENT_KEY) + _struct_fields(IntegerType(), "mask")
)
FACT_SCHEMA = StructType(
    RETENTION_SCHEMA.fields + _struct_fields(StringType(), "user_id_type")
)

LANDED_FILE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add(DAY_COLUMN, DateType())
    .add("subfolder", StringType())
    .add("content", BinaryType())
)
RESULT_LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("run_day", DateType())
    .add("line_text", StringType())
)
LOOKUP_SCHEMA = StructType(
    _struct_fields(LongType(), "lookup_id") + _struct_fields(StringType(), *DEVICE_KEY)
)


def require_columns(
    columns: Collection[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a `ValueError` listing any required columns missing from `columns`."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required column(s): {', '.join(missing)}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer can recognize as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
