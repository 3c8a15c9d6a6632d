"""Schema drift profiling: the JSON fields and types observed on the topic, compared with the tick schema."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import utc_date
from tickloom.operators.joins import lookup_side
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.scratch import materialize

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
    int: "integer",
    float: "float",
}


def count_field_types_by_day(messages: DataFrame) -> DataFrame:
    """Count messages by date, top-level field and JSON type, reporting absent schema fields as ``missing``.

    Redelivered messages are deduplicated, and payloads that are not complete JSON objects are excluded.
    """

    # Spark's JSON functions coerce values while parsing, so they cannot both distinguish 1, 1.0 and "1" and accept NaN.
    @F.arrow_udf("string")
    def infer_payload_schemas(payloads: pa.Array) -> pa.Array:
        return pa.array(map(_infer_field_types, payloads.to_pylist()), pa.string())

    schema_counts_df = materialize(
        messages.select(
            "partition_no",
            "offset_no",
            "received_at",
            infer_payload_schemas("value").alias("shape"),
        )
        .distinct()
        .groupBy(utc_date("received_at").alias("received_date"), "shape")
        .agg(*alias_columns(messages="count(*)", earliest="min(received_at)"))
    ).filter("shape IS NOT NULL")
    return (
        schema_counts_df.selectExpr(
            "*",
            "explode(from_json(shape, 'map<string, string>')) AS (field_name, json_type)",
        )
        .groupBy("received_date", "field_name", "json_type")
        .agg(*alias_columns(messages="sum(messages)", earliest="min(earliest)"))
        .join(
            lookup_side(
                schema_counts_df.groupBy("received_date").agg(
                    *alias_columns(counted="sum(messages)")
                )
            ),
            "received_date",
        )
        .select(
            "received_date",
            "field_name",
            "json_type",
            F.col("field_name").isin(TICK_SCHEMA.names).alias("is_declared"),
            "messages",
            F.expr("messages / counted AS share"),
            F.min("earliest")
            .over(Window.partitionBy("field_name", "json_type"))
            .alias("first_seen"),
        )
    )


def _infer_field_types(payload: bytes | None) -> str | None:
    try:
        # Parse integers as their length: only the type matters, and the value may be too long to convert.
        fields = json.loads((payload or b"").decode(), parse_int=len)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict):
        return None
    observed_types = {name: _JSON_TYPES[type(value)] for name, value in fields.items()}
    return json.dumps(dict.fromkeys(TICK_SCHEMA.names, "missing") | observed_types)
