"""Change-message sources.

Change messages carry ``topic, partition, offset, value, timestamp`` (plus
``key``). On a cluster they come from the broker through Spark's Kafka
source; landed copies are read as a file stream with the same columns.
Credentials are passed in by the caller and never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def kafka_options(bootstrap_servers: str, topics: list[str] | tuple[str, ...],
                  starting_offsets: str = "earliest", username: str | None = None,
                  password: str | None = None, max_offsets_per_trigger: int | None = None,
                  fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: subscribe to ``topics``
    from ``starting_offsets``; with a username, SASL/PLAIN over TLS.
    ``max_offsets_per_trigger`` bounds each micro-batch (backpressure);
    a stream stops when the broker has expired messages it has not read, unless
    ``fail_on_data_loss`` is off."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config":
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password or ""}";',
        })
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_changes(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A change-message stream from the broker (needs the Kafka source on
    the classpath)."""
    return spark.readStream.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)
