"""Column names and schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
# All timestamps are UTC and stored without a time zone, so the session time zone has no effect.
TIMESTAMP = TimestampNTZType()

LABEL = "is_fraud"
SPLITS = ("train", "val", "test")

# Merchant categories that are one-hot encoded for served models.
CATEGORIES = (
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
)
INDICATOR_PREFIX = "category_"
INDICATORS = tuple(INDICATOR_PREFIX + category for category in CATEGORIES)

# The nine raw input columns of a transaction and the 22 features derived from them.
INPUTS = (
    "amt",
    "gender",
    "zip",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
    "category",
)
NUMERICS = tuple(name for name in INPUTS if name not in ("gender", "category"))
FEATURES = (*(name for name in INPUTS if name != "category"), *INDICATORS)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, in schema order."""
    return {field.name: field.dataType for field in schema}


RAW_SCHEMA = struct(
    row_idx=BIGINT,
    trans_date_trans_time=STRING,
    cc_num=BIGINT,
    merchant=STRING,
    category=STRING,
    amt=DOUBLE,
    first=STRING,
    last=STRING,
    gender=STRING,
    street=STRING,
    city=STRING,
    state=STRING,
    zip=BIGINT,
    lat=DOUBLE,
    long=DOUBLE,
    city_pop=BIGINT,
    job=STRING,
    dob=STRING,
    trans_num=STRING,
    unix_time=BIGINT,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)
RAW_TYPES = get_column_types(RAW_SCHEMA)
RAW_COLUMNS = tuple(RAW_TYPES)

FEATURE_TYPES = {name: DOUBLE if name in NUMERICS else BIGINT for name in FEATURES}
FEATURE_SCHEMA = struct(**FEATURE_TYPES)
FEATURE_ROW_SCHEMA = struct(
    line_no=BIGINT, split_name=STRING, **FEATURE_TYPES, is_fraud=INT
)

OBJECT_SCHEMA = struct(object_name=STRING, stored_at=TIMESTAMP, file_bytes=BINARY)
ARCHIVE_SCHEMA = struct(archive_id=BIGINT, fetched_at=TIMESTAMP, zip_bytes=BINARY)
REQUEST_SCHEMA = struct(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    **{name: RAW_TYPES[name] for name in INPUTS},
)
PAYLOAD_SCHEMA = struct(payload_id=BIGINT, received_at=TIMESTAMP, body=STRING)

SCALER_SCHEMA = struct(feature=STRING, n_values=BIGINT, mean=DOUBLE, scale=DOUBLE)
NODE_SCHEMA = struct(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    fraud_share=DOUBLE,
)
# Portable model format: any engine can score from these columns, plus the tree nodes for a forest.
MODEL_TYPES = {
    "family": STRING,
    "scaler": ArrayType(struct(feature=STRING, mean=DOUBLE, scale=DOUBLE)),
    "intercept": DOUBLE,
    "weights": ArrayType(struct(feature=STRING, weight=DOUBLE)),
}
VERSION_SCHEMA = struct(
    model_version=BIGINT,
    run_id=STRING,
    created_at=TIMESTAMP,
    **MODEL_TYPES,
    nodes=ArrayType(NODE_SCHEMA),
)
RUN_SCHEMA = struct(
    run_id=STRING,
    job_id=BIGINT,
    family=STRING,
    started_at=TIMESTAMP,
    run_status=STRING,
    val_accuracy=DOUBLE,
    val_f1_score=DOUBLE,
    val_recall=DOUBLE,
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate the DataFrame against a schema, then select and cast the schema's columns in order."""
    require_columns(df, schema.names)
    actual_types = get_column_types(df.schema)
    expected_types = get_column_types(schema)
    mismatches = [
        f"{name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
        for name, data_type in expected_types.items()
        if not _is_compatible_type(actual_types[name], data_type)
    ]
    if mismatches:
        raise ValueError(
            f"The input has columns of the wrong type: {'; '.join(mismatches)}"
        )
    return pad_to_schema(df, schema)


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in get_column_types(schema).items()
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, NullType):
        return True
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return isinstance(actual, NumericType) if expected == DOUBLE else actual == expected
