"""Log records: reading files and topic messages, decoding and parsing.

A log record is one JSON object with ``@timestamp``, ``level``, ``thread``,
``logger``, ``message`` and ``context {client_ip, bytes_sent}``. Parsing never
stops on bad input: each row keeps its raw text and gets a ``reject_reason``
so rejects can be counted and quarantined instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from anomalog.functions.jsontext import (
    decode_json_object,
    integer_member,
    materialize,
    string_member,
)
from anomalog.functions.timetext import event_time

#: Columns a parsed record carries, in order.
RECORD_COLUMNS = (
    "ts_text",
    "level",
    "thread",
    "logger",
    "message",
    "client_ip",
    "bytes_sent",
    "event_time",
    "reject_reason",
)

#: Reject reasons of parse_logs, besides those of the JSON decoder.
NO_TIMESTAMP = "no_timestamp"
BAD_TIMESTAMP = "bad_timestamp"

#: Decode status of a topic message.
OK = "ok"
NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"

#: Schema of a message as landed from a topic (Kafka source columns).
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


def parse_logs(df: DataFrame, text_col: str = "raw", keep_record: bool = False) -> DataFrame:
    """Parse log text against the fixed record schema.

    Adds the columns of :data:`RECORD_COLUMNS`. Fields are taken by exact key;
    a missing key or a value of the wrong JSON type gives null. ``client_ip``
    and ``bytes_sent`` (a JSON integer within 64 bits) come from ``context``
    when it is an object. ``reject_reason`` is ``not_json``, ``not_object``,
    ``duplicate_key`` (at top level or inside ``context``), ``no_timestamp``
    or ``bad_timestamp``; it is null for a usable record. With ``keep_record``
    the decoded object is kept as the VARIANT column ``record``.
    """
    decoded = decode_json_object(df, text_col, allow_duplicate_keys=False)
    obj = F.col("_obj")
    fields = decoded.select(
        "*",
        string_member(obj, "$['@timestamp']").alias("ts_text"),
        string_member(obj, "$.level").alias("level"),
        string_member(obj, "$.thread").alias("thread"),
        string_member(obj, "$.logger").alias("logger"),
        string_member(obj, "$.message").alias("message"),
        string_member(obj, "$.context.client_ip").alias("client_ip"),
        integer_member(obj, "$.context.bytes_sent").alias("bytes_sent"),
    )
    fields = fields.withColumn("event_time", event_time(F.col("ts_text")))
    reason = (
        F.when(F.col("_json_status").isNotNull(), F.col("_json_status"))
        .when(F.col(text_col).isNull(), F.lit(None).cast("string"))
        .when(F.col("ts_text").isNull(), F.lit(NO_TIMESTAMP))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
    )
    out = fields.withColumn("reject_reason", reason).drop("_json_status")
    out = out.withColumnRenamed("_obj", "record") if keep_record else out.drop("_obj")
    return materialize(out, list(RECORD_COLUMNS))


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """parse_logs over a table of (file_name, line_no, line) rows."""
    parsed = parse_logs(log_lines.select("file_name", "line_no", F.col("line").alias("raw")))
    return parsed.select("file_name", "line_no", "raw", *RECORD_COLUMNS)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON-lines log files into parsed records with true line numbers.

    No schema is inferred: the record schema is fixed, so a field with an
    unexpected JSON type gives null instead of changing a column's type.
    """
    return parse_log_lines(read_text_lines(spark, path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line_no, line), numbering lines from 1.

    A large file is read in several splits. Within a split, rows keep file
    order and ``monotonically_increasing_id`` counts them; adding the line
    counts of the file's earlier splits gives the true line number. The split
    table has one row per split, so it is small and is broadcast.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(F.broadcast(splits), ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("row_id") - F.col("first_id") + F.col("lines_before") + 1).alias("line_no"),
        "line",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Turn the binary message value into UTF-8 text with a status.

    ``json_string`` is the value when it is valid UTF-8 (nothing trimmed);
    ``status`` is ``ok``, ``null_value`` or ``bad_utf8``.
    """
    as_text = F.col("value").cast("string")
    valid = F.is_valid_utf8(as_text)
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.when(F.col("value").isNotNull() & valid, as_text).alias("json_string"),
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(valid, F.lit(OK))
        .otherwise(F.lit(BAD_UTF8))
        .alias("status"),
    )


def utf8_text(binary: Column) -> Column:
    """Binary as UTF-8 text, null when null or not valid UTF-8."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_messages(messages: DataFrame) -> DataFrame:
    """decode_messages followed by parse_logs on the decoded text.

    Rows whose value is null or not UTF-8 keep that status as their
    ``reject_reason``; the others get parse_logs' reason.
    """
    decoded = decode_messages(messages)
    parsed = parse_logs(decoded, text_col="json_string")
    return parsed.withColumn(
        "reject_reason",
        F.when(F.col("status") != OK, F.col("status")).otherwise(F.col("reject_reason")),
    )
