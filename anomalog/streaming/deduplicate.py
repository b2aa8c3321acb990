"""Passing each message of a topic on once, however often and however late it is delivered again.

Two stages take turns. The first takes what has newly arrived and keeps the
earliest delivery of each message in it. The second lets through what was never
passed on before. It remembers 32 bytes for each message in Spark's state store,
which a restarted job takes up again from its checkpoint.

A stage that fails is run again on the same input before anything new is taken,
so a restart neither loses a message nor lets a repeat through.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from anomalog.sources.logs import MESSAGE_SCHEMA, parse_logs, utf8_text
from anomalog.streaming.live import MessageSource, batch_folder_writer, read_batches, read_message_stream, run_to_end, start_query

COLUMNS = MESSAGE_SCHEMA.fieldNames()
IDENTITY = "_message"


def with_identity(messages: DataFrame) -> DataFrame:
    """Add a digest that all deliveries of one message share.

    Usable log records are one message if topic, key and value are equal byte
    for byte. Of all other rows only copies of the same topic, partition and
    offset are.
    """
    parsed = parse_logs(messages.withColumn("_text", utf8_text(F.col("value"))), text_col="_text")
    is_record = F.col("_text").isNotNull() & F.col("reject_reason").isNull()
    # the parts before the topic have a fixed length or form, so different messages never give one text
    record = F.concat_ws("/", F.sha2("value", 256), F.coalesce(F.sha2("key", 256), F.lit("none")), "topic")
    place = F.concat_ws("/", "partition", "offset", "topic")
    return parsed.select(*COLUMNS, F.unhex(F.sha2(F.when(is_record, record).otherwise(place), 256)).alias(IDENTITY))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row for each message: its first delivery by arrival, then partition, then offset."""
    order = F.struct("timestamp", "partition", "offset")
    first = with_identity(messages).groupBy(IDENTITY).agg(F.min_by(F.struct(*COLUMNS), order).alias("first"))
    return first.select(IDENTITY, "first.*")


def pass_on_once(spark: SparkSession, source: MessageSource, folder: str) -> DataFrame:
    """Take what is new in the source, and return all messages passed on so far.

    `folder` holds the job's memory. With the same folder, every later call
    continues where the last one ended, also where that one failed.
    """
    staged, passed = f"{folder}/staged", f"{folder}/passed"

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch_folder_writer(staged)(first_deliveries(batch), batch_id)

    def let_through() -> None:
        rows = spark.readStream.schema(schema).parquet(f"{staged}/batch_id=*").select(*COLUMNS, IDENTITY)
        new = rows.dropDuplicates([IDENTITY]).select(*COLUMNS)
        run_to_end(start_query(new, passed, f"{folder}/memory", mode="append"), once=True)

    schema = StructType([*MESSAGE_SCHEMA, StructField(IDENTITY, BinaryType())])
    stage(spark.createDataFrame([], MESSAGE_SCHEMA), -1)
    let_through()
    # all that has arrived is one batch, since order counts within a batch only
    arrived = read_message_stream(spark, replace(source, max_per_trigger=None))
    run_to_end(start_query(arrived, staged, f"{folder}/taken", mode="append", writer=stage), once=True)
    let_through()
    return read_batches(spark, passed).select(*COLUMNS)
