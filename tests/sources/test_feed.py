import pytest

from farelake.sources.dataset import Dataset
from farelake.sources.feed import (
    PASSWORD_ENV_VAR,
    SETTING_PREFIX,
    USERNAME_ENV_VAR,
    BrokerFeed,
    TableFeed,
)

BROKER_OPTIONS = {"bootstrap_servers": "broker.test:9093", "topic": "rides"}


@pytest.fixture(autouse=True)
def no_credentials(monkeypatch):
    for env_var in (USERNAME_ENV_VAR, PASSWORD_ENV_VAR):
        monkeypatch.delenv(env_var, raising=False)


def make_feed_with_settings(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(SETTING_PREFIX + name, value)
    return Dataset(session, "tables").feed()


def test_feed_defaults_to_table_unless_broker_is_configured(spark):
    assert make_feed_with_settings(spark) == TableFeed("tables/ride_messages.parquet")
    broker_feed = make_feed_with_settings(
        spark,
        **BROKER_OPTIONS,
        max_offsets_per_trigger="500",
        fail_on_data_loss="False"
    )
    assert broker_feed == BrokerFeed(
        **BROKER_OPTIONS, max_offsets_per_trigger=500, fail_on_data_loss=False
    )


@pytest.mark.parametrize(
    "settings", [{"topic": "rides"}, BROKER_OPTIONS | {"fail_on_data_loss": "yes"}]
)
def test_rejects_incomplete_or_invalid_broker_settings(spark, settings):
    with pytest.raises(ValueError):
        make_feed_with_settings(spark, **settings)


def test_broker_defaults():
    assert BrokerFeed(**BROKER_OPTIONS).options() == {
        "kafka.bootstrap.servers": "broker.test:9093",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10000",
        "failOnDataLoss": "true",
        "kafka.request.timeout.ms": "10000",
        "kafka.session.timeout.ms": "10000",
    }


def test_credentials_are_read_from_environment_and_escaped(monkeypatch):
    # The username and password are dummy test values.
    monkeypatch.setenv(USERNAME_ENV_VAR, "reader")
    with pytest.raises(ValueError):
        BrokerFeed(**BROKER_OPTIONS).options()
    monkeypatch.setenv(PASSWORD_ENV_VAR, 'made"up\\')
    options = BrokerFeed(**BROKER_OPTIONS).options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="made\"up\\";'
    )
