"""Data quality rules, integrity checks and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.time import Period
from farelake.plans.bronze import Bronze
from farelake.plans.silver import Silver, enrich
from farelake.quality import event_audits, feed_audits, integrity
from farelake.quality.enforcement import QualityGate
from farelake.quality.rules import filter_valid
from farelake.quality.volume import detect_volume_anomalies
from farelake.queries.inputs import (
    END_DATE,
    START_DATE,
    load_rides,
    load_star,
    load_valid_events,
    resolve_work_dir,
)
from farelake.schema import STATUS
from farelake.sources.dataset import Dataset
from farelake.sources.decode import decode_files, decode_messages


def quality_drop_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid events and return those quarantined for a missing ID or a negative fare."""
    quality_gate = QualityGate(spark, resolve_work_dir(spark, folder))
    return quality_gate.quarantine_invalid(Dataset(spark, data_dir).events()).drop(
        "ingest_ts"
    )


def quality_pickup_order_warnings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all valid events and return those whose pickup precedes their booking."""
    quality_gate = QualityGate(spark, resolve_work_dir(spark, folder))
    return quality_gate.warn_of_early_pickups(Dataset(spark, data_dir).events())


def quality_rule_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish daily pass and fail counts for every rule."""
    dataset = Dataset(spark, data_dir)
    return QualityGate(spark, resolve_work_dir(spark, folder)).publish_metrics(
        dataset.events(), dataset.maps()
    )


def silver_rule_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the event stream and return the per-rule metrics collected during processing."""
    dataset = Dataset(spark, data_dir)
    silver = Silver(spark, resolve_work_dir(spark, folder))
    silver.update(dataset.event_stream(), dataset.maps())
    return silver.rule_outcomes()


def quality_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in valid events that are missing from the reference tables."""
    return integrity.find_orphan_keys(
        load_valid_events(spark, data_dir), Dataset(spark, data_dir).maps()
    )


def quality_fact_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table has one row per ride, and report duplicates in upstream layers."""
    star = load_star(spark, data_dir)
    layers = {
        "ride_events": star.events,
        "silver_obt": enrich(star.events, star.maps),
        "fact_rides": star.rides(),
    }
    return integrity.audit_ride_uniqueness(layers)


def quality_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every foreign key in the fact table has a matching dimension row."""
    star = load_star(spark, data_dir)
    return integrity.audit_referential_integrity(star, star.maps)


def quality_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Detect days with unusually low or high ride volume, per city and overall."""
    return detect_volume_anomalies(
        load_rides(spark, data_dir), Period(start_date, end_date)
    )


def reference_fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reference keys and the join fan-out they would cause in silver."""
    reference_data = Dataset(spark, data_dir).maps()
    return integrity.audit_fan_out(load_valid_events(spark, data_dir), reference_data)


def fact_name_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the fact table that a full refresh with new reference files would change."""
    star = load_star(spark, data_dir)
    scratch_bronze = Bronze(spark, resolve_work_dir(spark, None))
    scratch_bronze.load_maps(Dataset(spark, data_dir).map_landing)
    return integrity.find_name_restatements(
        star.rides(), star.maps, scratch_bronze.maps()
    )


def sequence_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose latest state depends on ingest order as a tiebreaker."""
    return event_audits.find_sequence_tie_conflicts(load_valid_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics on late and out-of-order events."""
    return event_audits.late_event_report(load_valid_events(spark, data_dir))


def ride_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ride status transitions, including skipped and backward steps."""
    reference_data = Dataset(spark, data_dir).maps()
    return event_audits.summarise_status_transitions(
        load_valid_events(spark, data_dir), reference_data
    )


def ride_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and range for all 43 ride fields."""
    return event_audits.profile_fields(Dataset(spark, data_dir).events())


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed rides whose fare components do not sum to the amount charged."""
    return event_audits.find_fare_mismatches(load_rides(spark, data_dir, STATUS))


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the live feed."""
    return feed_audits.find_offset_gaps(Dataset(spark, data_dir).messages())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live feed's field names and JSON types to detect data loss from schema drift."""
    return feed_audits.detect_schema_drift(Dataset(spark, data_dir).messages())


def message_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's values that decoding drops for an unknown field or type mismatch."""
    return feed_audits.extract_rescued_values(Dataset(spark, data_dir).messages())


def history_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history files against the live feed for each ride."""
    dataset = Dataset(spark, data_dir)
    history_df = decode_files(dataset.ride_files())
    live_df = decode_messages(dataset.messages())
    return feed_audits.reconcile_sources(
        filter_valid(history_df), filter_valid(live_df)
    )
