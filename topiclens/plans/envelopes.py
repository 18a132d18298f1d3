"""Envelope jobs over the JSON topic of the record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import configure, work_dir
from topiclens.sources.record_log import read_records, text_topic
from topiclens.sources.tables import VersionedTable, write_table
from topiclens.operators import envelopes as E
from topiclens.operators import target_tables

ENVELOPE_TOPIC = "envelopes.raw"


def envelope_records(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Distinct records of the envelope topic."""
    configure(spark)
    return text_topic(read_records(spark, base_dir), topic, ["key", "value", "timestamp"])


def _good(spark, base_dir, topic, exact=False):
    return E.good_envelopes(envelope_records(spark, base_dir, topic), exact)


def _with_copies(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Records of the topic, copies included: for reports that drop copies of
    their small results, so that no payload is shuffled."""
    configure(spark)
    return read_records(spark, base_dir).where(F.col("topic") == topic).select(*E.ID, "value")


def envelope_status(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Exactly one shape status per envelope record."""
    return E.envelope_status(_with_copies(spark, base_dir, topic)).distinct()


def parse_json_records(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Each record's value parsed as one JSON text of any type, as compact JSON."""
    return E.json_values(E.parse_envelopes(envelope_records(spark, base_dir, topic), exact=True))


def drop_malformed(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Envelope records that parse as JSON, with their status."""
    return E.drop_malformed(envelope_records(spark, base_dir, topic))


def envelope_rejects(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC,
                     out: str | None = None) -> DataFrame:
    """Valid JSON of the wrong shape, written to a rejects table and read back."""
    rejects = E.envelope_rejects(envelope_records(spark, base_dir, topic))
    return write_table(spark, rejects, out, "envelope-rejects")


def envelope_status_summary(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Records per status, and entries carried by good ones."""
    return E.status_summary(E.parse_envelopes(_with_copies(spark, base_dir, topic)))


def envelope_source_summary(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Good envelopes and entries per upstream system, target and table."""
    return E.source_summary(_good(spark, base_dir, topic))


def envelope_header(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """The header of each good envelope as a map and as named fields."""
    return E.envelope_header(_good(spark, base_dir, topic))


def envelope_body_lines(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Each good envelope's Body entries rendered and joined by line feeds."""
    return E.body_lines(_good(spark, base_dir, topic, exact=True))


def envelope_body_rows(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """One row per Body entry of each good envelope, with position, kind and rendering."""
    return E.body_rows(_good(spark, base_dir, topic, exact=True))


def envelope_typed_fields(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Named fields of each object entry as typed columns."""
    return E.typed_fields(E.object_entries(_good(spark, base_dir, topic)))


def envelope_time_fields(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """The four time encodings of each object entry as timestamps."""
    ent = E.object_entries(_good(spark, base_dir, topic), keep=E.ID + ["header"])
    return E.time_fields(ent)


def envelope_batch_size_check(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Good envelopes whose header batch_size is not their entry count."""
    return E.batch_size_check(E.good_envelopes(_with_copies(spark, base_dir, topic))).distinct()


def envelope_entry_dedupe(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """One row per entry id with its first occurrence and number of copies."""
    return E.entry_dedupe(_good(spark, base_dir, topic))


def envelope_field_paths(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """How many object entries carry each field path and JSON type."""
    return E.field_paths(_good(spark, base_dir, topic))


def entity_current_state(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC,
                         table: str | None = None) -> DataFrame:
    """Latest entry per entity, merged into a state table keyed by entity_key.

    The merge keeps, per key, whichever of the stored row and the new
    candidates wins, so applying the same envelopes again changes nothing.
    """
    cands = E.entity_candidates(_good(spark, base_dir, topic))
    state = VersionedTable(spark, table, "entity-state", key="entity_key", order=E.ENTITY_ORDER)
    state.merge_latest(E.latest_per_entity(cands), key="entity_key", order=E.ENTITY_ORDER)
    return state.read().select(*E.ENTITY_COLUMNS)


def target_table_load_job(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC, out: str | None = None) -> DataFrame:
    """Load the entries of good envelopes into the tables their headers name.

    ``out`` keeps the tables; :func:`topiclens.operators.target_tables.read_target`
    reads one of them. A later call with the same ``out`` adds only envelopes
    that were not loaded before.
    """
    configure(spark)
    out = out or work_dir(spark, "target-tables")
    records = read_records(spark, base_dir).where(F.col("topic") == topic)
    target_tables.load_targets(records.select(*E.ID, "key", "value", "timestamp"), out)
    return target_tables.read_entries(spark, out)


def entity_status_history(spark: SparkSession, base_dir: str, topic: str = ENVELOPE_TOPIC, out: str | None = None) -> DataFrame:
    """Periods of unchanged status per entity, written to a history table."""
    # The candidates are read several times; envelopes are parsed once.
    cands = write_table(spark, E.entity_candidates(_good(spark, base_dir, topic)), None, "entity-entries")
    return write_table(spark, E.status_history(cands), out, "entity-history")


def entity_status_daily(spark: SparkSession, base_dir: str, first: str = "2026-03-02", last: str = "2026-03-08",
                        topic: str = ENVELOPE_TOPIC) -> DataFrame:
    """Entities in each status at the end of each day (UTC), to follow a rollout."""
    return E.statuses_per_day(entity_status_history(spark, base_dir, topic), first, last)
