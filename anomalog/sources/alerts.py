"""Reading alerts back from the alert topic.

An alert message has the alert key (the group's latest timestamp text) and
a value that is a log record plus an ``anomaly_score`` member. Readers never
stop on a bad message: each row gets a status instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalog.functions.jsontext import (
    decode_json_object,
    integer_member,
    number_member,
    string_member,
)
from anomalog.sources.logs import BAD_UTF8, NULL_VALUE, OK, utf8_text

#: Top-level members that carry model internals, not log content.
MODEL_FIELDS = ("features", "raw_features", "level_idx", "logger_idx", "cluster_prediction")

ALERT_COLUMNS = (
    "partition",
    "offset",
    "timestamp",
    "key_text",
    "status",
    "ts_text",
    "level",
    "thread",
    "logger",
    "message",
    "client_ip",
    "bytes_sent",
    "anomaly_score",
)


def read_alerts(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decode alert messages into typed fields with a status.

    ``status`` is ``null_value``, ``bad_utf8``, ``not_json`` (not exactly one
    RFC 8259 value; ``NaN`` is not JSON), ``not_object`` or ``ok``. In ok rows a
    repeated key counts by its last occurrence. With ``keep_payload`` the
    decoded object is kept as a VARIANT column ``payload`` and the top-level
    keys that were repeated as ``repeated_keys``.
    """
    decoded = messages.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        F.col("value").isNull().alias("_null"),
        utf8_text(F.col("value")).alias("_text"),
    )
    parsed = decode_json_object(
        decoded,
        "_text",
        allow_duplicate_keys=True,
        obj_col="payload",
        status_col="_json_status",
        repeated_col="repeated_keys",
    )
    status = (
        F.when(F.col("_null"), F.lit(NULL_VALUE))
        .when(F.col("_text").isNull(), F.lit(BAD_UTF8))
        .when(F.col("_json_status").isNotNull(), F.col("_json_status"))
        .otherwise(F.lit(OK))
    )
    obj = F.col("payload")
    out = parsed.select(
        "partition",
        "offset",
        "timestamp",
        "key_text",
        status.alias("status"),
        string_member(obj, "$['@timestamp']").alias("ts_text"),
        string_member(obj, "$.level").alias("level"),
        string_member(obj, "$.thread").alias("thread"),
        string_member(obj, "$.logger").alias("logger"),
        string_member(obj, "$.message").alias("message"),
        string_member(obj, "$.context.client_ip").alias("client_ip"),
        integer_member(obj, "$.context.bytes_sent").alias("bytes_sent"),
        number_member(obj, "$.anomaly_score").alias("anomaly_score"),
        "payload",
        "repeated_keys",
    )
    if not keep_payload:
        out = out.drop("payload", "repeated_keys")
    return out


def ok_alerts(messages: DataFrame) -> DataFrame:
    """read_alerts rows whose payload is an object, with the payload kept."""
    return read_alerts(messages, keep_payload=True).filter(F.col("status") == OK)
