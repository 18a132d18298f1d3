"""JSON envelopes: ``{"header": {...}, "Body": [entry, ...]}`` messages.

Every record gets exactly one status (see ``topiclens.functions.json``).
Good envelopes (status ``ok``) can be unwrapped into one text per envelope,
one row per Body entry, or typed columns; the others are set aside with their
status instead of stopping the job. Duplicate JSON keys resolve to the last
(``spark.sql.variant.allowDuplicateKeys``, set by ``configure``).

The document is parsed once per record: the parse runs inside a generator
(``inline``) so that later filters on the status cannot copy the parse into
the filter condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.json import envelope_status as _status_expr
from topiclens.functions.json import (
    has_long_numbers, json_kind, json_wrappers, mark_long_numbers, render, single_json, unmark_long_numbers)
from topiclens.functions.pyudf import PATH_COUNT_SCHEMA, json_path_counts
from topiclens.functions.text import decode_utf8
from topiclens.operators.ordered import dense_position, previous_row

ID = ["topic", "partition", "offset"]


def parse_envelopes(records: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``text`` (decoded value), ``status`` and ``doc`` (the variant, NULL
    unless the text is exactly one JSON value) to each record.

    With ``exact``, numbers that a variant would round are kept as marked
    strings, for renderings that give them back; ``marked`` says where that is.
    """
    extra = [c for c in records.columns if c not in ("value",)]
    d = records.select(*extra, "value", decode_utf8("value").alias("text"))
    d = d.withColumn("marked", has_long_numbers(F.col("text")) if exact else F.lit(False))
    extra.append("marked")
    arr, obj_ok = json_wrappers(F.when(F.col("marked"), mark_long_numbers(F.col("text"))).otherwise(F.col("text")) if exact else F.col("text"))
    d = d.select(
        *extra, "value", "text",
        F.inline(F.array(F.struct(arr.alias("_arr"), obj_ok.alias("_ok")))),
    )
    status = _status_expr(F.col("value"), F.col("text"), F.col("_arr"), F.col("_ok"))
    doc = F.when(single_json(F.col("_arr"), F.col("_ok")), F.try_variant_get(F.col("_arr"), "$[0]", "variant"))
    return d.select(*extra, "value", "text", status.alias("status"), doc.alias("doc"))


def envelope_status(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, status`` for every record."""
    return parse_envelopes(records).select(*ID, "status")


def drop_malformed(records: DataFrame) -> DataFrame:
    """Records that parse as JSON (NULL values kept as ``null_value``)."""
    return (
        parse_envelopes(records)
        .where(F.col("status") != "malformed")
        .select(*ID, decode_utf8("key").alias("key"), F.col("text").alias("value"), "status")
    )


def envelope_rejects(records: DataFrame) -> DataFrame:
    """Valid JSON with the wrong shape (and NULL values), with their status."""
    return (
        parse_envelopes(records)
        .where(~F.col("status").isin("ok", "malformed"))
        .select(*ID, decode_utf8("key").alias("key"), F.col("text").alias("value"), "status")
    )


def strict_statuses(parsed: DataFrame) -> DataFrame:
    """Fail the job on the first record whose status is neither ``ok`` nor
    ``malformed`` (malformed records are still dropped silently)."""
    bad = ~F.col("status").isin("ok", "malformed")
    msg = F.concat(F.lit("rejected envelope "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                   F.lit("/"), F.col("offset").cast("string"), F.lit(": "), F.col("status"))
    return parsed.withColumn("status", F.when(bad, F.raise_error(msg).cast("string")).otherwise(F.col("status")))


def good_envelopes(records: DataFrame, exact: bool = False) -> DataFrame:
    """Envelopes with status ``ok``: their ``text``, with ``header`` (variant)
    and ``body`` (array of variants) split out. Ask for ``exact`` numbers to
    render entries, not to read typed fields."""
    p = parse_envelopes(records, exact).where(F.col("status") == "ok")
    keep = [c for c in p.columns if c not in ("value", "status", "doc")]
    return p.select(
        *keep,
        F.try_variant_get("doc", "$.header", "variant").alias("header"),
        F.try_variant_get("doc", "$.Body", "array<variant>").alias("body"),
    )


def _exactly(rendered: Column) -> Column:
    return F.when(F.col("marked"), unmark_long_numbers(rendered)).otherwise(rendered)


def body_text() -> Column:
    """The Body entries of a good envelope, rendered and joined by line feeds."""
    return _exactly(F.array_join(F.transform("body", render), "\n"))


def body_lines(good: DataFrame) -> DataFrame:
    """One row per envelope: its Body entries rendered and joined by line feeds."""
    return good.select(*ID, decode_utf8("key").alias("key"), body_text().alias("lines"))


def body_entries(good: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per Body entry: the ``keep`` columns, ``pos`` and ``entry`` (variant)."""
    keep = keep if keep is not None else ID
    return good.select(*keep, F.posexplode("body").alias("pos", "entry"))


def body_rows(good: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per Body entry with its position, JSON kind and rendering, and
    the columns ``keep``."""
    ids = [*ID, *(keep or [])]
    e = body_entries(good, keep=[*ids, "marked"])
    return e.select(*ids, "pos", json_kind(F.col("entry")).alias("kind"), _exactly(render(F.col("entry"))).alias("entry"))


def json_values(parsed: DataFrame) -> DataFrame:
    """Whether each record is one JSON text, and that text in compact form."""
    found = F.col("doc").isNotNull()
    return parsed.select(*ID, found.alias("parsed"), F.when(found, _exactly(F.to_json("doc"))).alias("json"))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def object_entries(good: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Body entries that are JSON objects."""
    e = body_entries(good, keep)
    return e.where(is_object(F.col("entry")))


# Named fields of an entry and the type each is converted to; the path is
# exact and case-sensitive.
TYPED_FIELDS = [
    ("entry_id", "$.entry_id", "bigint"),
    ("entity_key", "$.entity_key", "string"),
    ("entity_id", "$.entity_id", "string"),
    ("status", "$.field_values.Status", "string"),
    ("completed", "$.field_values.Completed", "boolean"),
    ("max_retries", "$.field_values.MaxNumAutoRetries", "int"),
    ("status_updated", "$.field_values.StatusUpdated", "bigint"),
    ("location", "$.location", "string"),
    ("tags", "$.tags", "array<string>"),
]


def typed_fields(entries: DataFrame, fields=TYPED_FIELDS) -> DataFrame:
    """Project each named field into its type; NULL where missing, JSON null,
    out of range or not convertible (numeric text such as '5' converts)."""
    keep = [c for c in entries.columns if c != "entry"]
    return entries.select(
        *keep, *[F.try_variant_get(F.col("entry"), path, typ).alias(name) for name, path, typ in fields]
    )


def _ntz_from_parts(text: Column, pattern: str, with_millis: bool) -> Column:
    g = lambda i: F.regexp_extract(text, pattern, i).cast("int")
    secs = g(6).cast("decimal(9,3)")
    if with_millis:
        secs = secs + g(7).cast("decimal(9,3)") / F.lit(1000)
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(g(1), g(2), g(3), g(4), g(5), secs.cast("decimal(16,6)")),
    )


TX_TIMES = r"^(\d{4})-(\d{2})-(\d{2})(\d{2}):(\d{2}):([0-5]\d)\z"
TX_ID = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})([0-5]\d)(\d{3})"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
MILLIS_RANGE = (-62135596800000, 253402300799999)


def time_fields(entries: DataFrame, header: str = "header") -> DataFrame:
    """The four time encodings of an envelope read into timestamps.

    ``tx_time``: ``header.tx_times`` as ``yyyy-MM-ddHH:mm:ss`` (no zone);
    ``tx_id_time``: the first 17 digits of ``header.transaction_id`` as
    ``yyyyMMddHHmmssSSS`` (no zone); ``entry_time``: the entry's ISO-8601
    ``time`` with an offset; ``updated``: ``field_values.StatusUpdated`` in
    epoch milliseconds. Anything else gives NULL.
    """
    e = F.col("entry")
    h = F.col(header)
    tx_times = F.try_variant_get(h, "$.tx_times", "string")
    tx_id = F.try_variant_get(h, "$.transaction_id", "string")
    t = F.try_variant_get(e, "$.time", "string")
    ms = F.try_variant_get(e, "$.field_values.StatusUpdated", "bigint")
    keep = [c for c in entries.columns if c not in ("entry", header)]
    return entries.select(
        *keep,
        _ntz_from_parts(tx_times, TX_TIMES, False).alias("tx_time"),
        _ntz_from_parts(tx_id, TX_ID, True).alias("tx_id_time"),
        F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t)).cast("timestamp").alias("entry_time"),
        F.when(ms.between(*MILLIS_RANGE), F.timestamp_millis(ms)).alias("updated"),
    )


HEADER_FIELDS = ["transaction_id", "source_system", "tx_times", "batch_size"]


def envelope_header(good: DataFrame) -> DataFrame:
    """The header as a map of texts and as named string fields."""
    h = F.col("header")
    return good.select(
        *ID,
        F.try_variant_get(h, "$", "map<string,string>").alias("header"),
        *[F.try_variant_get(h, f"$.{name}", "string").alias(name) for name in HEADER_FIELDS],
    )


def status_summary(parsed: DataFrame) -> DataFrame:
    """Records per status and the number of Body entries carried by good ones.
    Copies of a record count once."""
    n = F.when(
        F.col("status") == "ok",
        F.size(F.try_variant_get("doc", "$.Body", "array<variant>")),
    ).otherwise(0)
    return parsed.select(*ID, "status", n.alias("entries")).distinct().groupBy("status").agg(
        F.count(F.lit(1)).alias("records"), F.sum("entries").cast("bigint").alias("entries")
    )


BASE10 = r"^[+-]?[0-9]+\z"


def batch_size_check(good: DataFrame) -> DataFrame:
    """Good envelopes whose header batch_size is not their entry count."""
    text = F.try_variant_get("header", "$.batch_size", "string")
    n = F.size("body")
    d = good.select(*ID, text.alias("batch_size"), n.cast("int").alias("entries"))
    d = d.withColumn("_bs", F.col("batch_size"))
    declared = F.when(F.col("_bs").rlike(BASE10), F.expr("try_cast(_bs as bigint)"))
    return d.where(declared.isNull() | (declared != F.col("entries"))).drop("_bs")


def entity_candidates(good: DataFrame) -> DataFrame:
    """Object entries that carry a string ``entity_key``, typed, with the
    ordering fields used to pick the winner per entity."""
    ent = object_entries(good, keep=ID + ["timestamp"])
    ent = ent.where(json_kind(F.try_variant_get("entry", "$.entity_key", "variant")) == "string")
    return typed_fields(ent, [f for f in TYPED_FIELDS if f[0] in ("entry_id", "entity_key", "status", "completed", "status_updated")])


ENTITY_ORDER = ["status_updated", "timestamp", "partition", "offset", "pos"]
ENTITY_COLUMNS = ["entity_key", "entry_id", "status", "completed", "status_updated", "partition", "offset", "pos"]


def latest_per_entity(candidates: DataFrame) -> DataFrame:
    """The winning entry per entity: greatest status_updated (NULL loses),
    then later record timestamp, partition, offset and position."""
    fields = [c for c in ENTITY_COLUMNS if c != "entity_key"] + ["timestamp"]
    w = candidates.groupBy("entity_key").agg(
        F.max_by(F.struct(*fields), F.struct(*ENTITY_ORDER)).alias("w")
    )
    return w.select("entity_key", *[F.col("w")[c].alias(c) for c in fields])


def status_history(candidates: DataFrame) -> DataFrame:
    """One row per period in which an entity's status stayed the same.

    Of several entries with one ``status_updated`` the last stored one counts.
    Periods follow each other without gaps; the last one has no ``valid_to``.
    Entities with very many entries are worked on in slices of a day.
    """
    day = lambda c: F.floor(F.col(c) / 86_400_000)
    known = candidates.where("status_updated is not null").groupBy("entity_key", F.col("status_updated").alias("valid_from")).agg(
        F.max_by(F.struct("status"), F.struct("timestamp", "partition", "offset", "pos")).alias("w"))
    known = known.select("entity_key", "valid_from", "w.status")
    total = known.groupBy("entity_key").agg(F.count("*").alias("_total"))
    rows = dense_position(known, ["entity_key"], ["valid_from"], day("valid_from"), "_place")
    rows = previous_row(rows, ["entity_key"], ["valid_from"], day("valid_from"), ["valid_from", "status"])
    starts = rows.where(F.col("prev_valid_from").isNull() | ~F.col("status").eqNullSafe(F.col("prev_status")))
    # Backwards in time, the row before is the period after.
    starts = starts.select("entity_key", "valid_from", "status", "_place", (-F.col("valid_from")).alias("_back"))
    periods = previous_row(starts, ["entity_key"], ["_back"], day("_back"), ["valid_from", "_place"], "next_")
    return periods.join(total, "entity_key").select(
        "entity_key", "valid_from", F.col("next_valid_from").alias("valid_to"), "status",
        (F.coalesce("next__place", "_total") - F.col("_place")).alias("updates"))


def statuses_per_day(periods: DataFrame, first: str, last: str) -> DataFrame:
    """How many entities stood in each status at the end of each UTC day from
    ``first`` to ``last``, from the periods of :func:`status_history`.

    Each period adds one to its status on the day it begins and takes one off on
    the day it ends. Only the sums per status and day are put in order and
    filled up over days without changes.
    """
    low, high = F.unix_date(F.lit(first).cast("date")), F.unix_date(F.lit(last).cast("date"))
    day = lambda c: F.greatest(F.floor(F.col(c) / 86_400_000), low)
    changes = periods.select("status", F.explode(F.array(
        F.struct(day("valid_from").alias("day"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("valid_to").isNotNull(), day("valid_to")).alias("day"), F.lit(-1).alias("change")))).alias("c"))
    sums = changes.where(F.col("c.day") <= high).groupBy("status", "c.day").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy("status").orderBy("day")
    levels = sums.select("status", "day", F.sum("change").over(in_order).alias("entities"),
                         (F.coalesce(F.lead("day").over(in_order), high + 1) - 1).alias("until"))
    days = levels.where("entities > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "status", "entities")
    return days.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "status", "entities")


def entry_dedupe(good: DataFrame) -> DataFrame:
    """One row per integer entry_id with where it first appeared and how often."""
    ent = object_entries(good, keep=ID + ["timestamp"])
    raw = F.try_variant_get("entry", "$.entry_id", "variant")
    eid = F.try_variant_get("entry", "$.entry_id", "bigint")
    ent = ent.select("timestamp", "partition", "offset", "pos",
                     F.when(F.schema_of_variant(raw) == "BIGINT", eid).alias("entry_id"))
    ent = ent.where(F.col("entry_id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "pos"))
    return ent.groupBy("entry_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "entry_id",
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        F.col("f.pos").alias("first_pos"),
        "copies",
    )


def field_paths(good: DataFrame) -> DataFrame:
    """How many object entries carry each (path, JSON type).

    The walk over an entry's tree runs in Python over Arrow batches (its
    depth is not known in advance) and counts the pairs within each task;
    Spark adds up the per-task counts.
    """
    pairs = good.select("text").mapInArrow(json_path_counts, PATH_COUNT_SCHEMA)
    return pairs.groupBy("path", "type").agg(F.sum("entries").cast("bigint").alias("entries"))


def source_summary(good: DataFrame) -> DataFrame:
    """Per (source_system, target_system, table_name) of the header: good
    envelopes, Body entries, and the first and last header tx_times read as
    ``yyyy-MM-ddHH:mm:ss`` (unreadable times are left out)."""
    h = F.col("header")
    tx = _ntz_from_parts(F.try_variant_get(h, "$.tx_times", "string"), TX_TIMES, False)
    d = good.select(
        F.try_variant_get(h, "$.source_system", "string").alias("source_system"),
        F.try_variant_get(h, "$.target_system", "string").alias("target_system"),
        F.try_variant_get(h, "$.table_name", "string").alias("table_name"),
        F.size("body").alias("n"),
        tx.alias("tx"),
    )
    return d.groupBy("source_system", "target_system", "table_name").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum("n").cast("bigint").alias("entries"),
        F.min("tx").alias("first_tx_time"),
        F.max("tx").alias("last_tx_time"),
    )
