"""Live ride feed sources: a Kafka-compatible broker, or a table of messages exported from one.

Both expose the columns of Spark's Kafka source: key, value, topic, partition, offset and timestamp.
"""

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from farelake.schema import MESSAGE_TYPES, to_ddl
from farelake.storage.parquet import repartition_if_few_row_groups, stream_parquet

SETTING_PREFIX = "spark.farelake.broker."
USERNAME_ENV_VAR = "FARELAKE_BROKER_USERNAME"
PASSWORD_ENV_VAR = "FARELAKE_BROKER_PASSWORD"


def as_broker_records(messages_df: DataFrame) -> DataFrame:
    """Rename the columns of a message table to match the Kafka source."""
    return messages_df.withColumnsRenamed(
        {name: name.removeprefix("msg_") for name in MESSAGE_TYPES}
    )


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a Parquet table. New files are picked up by the next run."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._records(
            spark.read.schema(to_ddl(MESSAGE_TYPES)).parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._records(stream_parquet(spark, self.path, to_ddl(MESSAGE_TYPES)))

    def _records(self, messages_df: DataFrame) -> DataFrame:
        return as_broker_records(
            repartition_if_few_row_groups(messages_df, self.path, "msg_offset")
        )


@dataclass(frozen=True)
class BrokerFeed:
    """A feed backed by a broker topic. Requires Spark's Kafka connector on the classpath.

    If FARELAKE_BROKER_USERNAME and FARELAKE_BROKER_PASSWORD are set in the environment, the client
    authenticates with SASL/PLAIN over TLS. Credentials are never part of the Spark config.
    """

    bootstrap_servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int = 10_000
    fail_on_data_loss: bool = True
    request_timeout_ms: int = 10_000
    session_timeout_ms: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> "BrokerFeed | None":
        """Build a feed from the `spark.farelake.broker.<field>` settings; None if none are set."""
        settings = {}
        for field in fields(cls):
            value = spark.conf.get(SETTING_PREFIX + field.name, None)
            if value is not None:
                settings[field.name] = (
                    _parse_bool(value) if field.type is bool else field.type(value)
                )
        if not settings:
            return None
        for required in ("bootstrap_servers", "topic"):
            if required not in settings:
                raise ValueError(
                    f"set {SETTING_PREFIX}{required} to read from a broker"
                )
        return cls(**settings)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.max_offsets_per_trigger),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "kafka.request.timeout.ms": str(self.request_timeout_ms),
            "kafka.session.timeout.ms": str(self.session_timeout_ms),
            **_build_sasl_options(),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.load(format="kafka", **self.options())


Feed = TableFeed | BrokerFeed


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _build_sasl_options() -> dict[str, str]:
    username = os.environ.get(USERNAME_ENV_VAR)
    password = os.environ.get(PASSWORD_ENV_VAR)
    if not username and not password:
        return {}
    if not username or not password:
        raise ValueError(
            f"set both {USERNAME_ENV_VAR} and {PASSWORD_ENV_VAR}, or neither"
        )
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={_quote(username)} password={_quote(password)};"
        ),
    }
