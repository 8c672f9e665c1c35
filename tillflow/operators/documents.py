"""Document lifecycle: validation of the XML document change log, the current document
table, the audit log, the notification feed, document analytics, and the JSON
invoice store.

The change log ``(seq, commit_id, commit_ts, op, <document row>)`` is the source of
truth; every output here is a pure function of it, so replays, redeliveries and
any split into batches give the same result.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, padded_number

DOC_COLUMNS = ["id_transaccion", "prefijo", "numero", "xml_texto", "xml_cufe", "xml_qr", "fecha_pos", "transaccion",
               "terminal", "tienda_pos", "estado", "observaciones", "fecha_proceso"]
NULLABLE = {"xml_cufe", "xml_qr", "observaciones"}
REQUIRED = ["seq", "commit_id", "commit_ts", "op"] + [c for c in DOC_COLUMNS if c not in NULLABLE]
OPS = ("INSERT", "UPDATE", "DELETE")


def well_formed_xml(col: Column) -> Column:
    """True when the text is one well-formed XML document, by a standard parser; null is not.

    Spark's own XML functions accept text around or after the root element, so the text
    goes to the parser in Arrow batches, of which one text at a time is unpacked. Nothing
    outside the text is ever read.
    """
    @F.arrow_udf("boolean")
    def parses(texts: pa.Array) -> pa.Array:
        from xml.parsers import expat

        def one(text):
            try:
                return text is not None and bool(expat.ParserCreate("utf-8").Parse(text, True))
            except expat.ExpatError:
                return False

        return pa.array([one(text.as_py()) for text in texts.cast(pa.binary())], pa.bool_())

    return parses(col)


def change_reason(cfg: InvoiceConfig = DEFAULT) -> Column:
    """The first broken rule of a change: 'op', 'null', 'length' or 'xml'; null for a valid change."""
    op = F.col("op")
    is_delete = op == "DELETE"
    any_null = F.lit(False)
    for c in REQUIRED:
        any_null = any_null | F.col(c).isNull()
    too_long = ((F.length("prefijo") > cfg.prefix_max) | (F.length("numero") > cfg.number_max)
                | (F.length("transaccion") > cfg.short_field_max) | (F.length("terminal") > cfg.short_field_max)
                | (F.length("tienda_pos") > cfg.short_field_max))
    return (F.when(op.isNull() | ~op.isin(*OPS), F.lit("op"))
            .when(is_delete & F.col("id_transaccion").isNull(), F.lit("null"))
            .when(is_delete, F.lit(None).cast("string"))
            .when(any_null, F.lit("null"))
            .when(F.coalesce(too_long, F.lit(False)), F.lit("length"))
            .when(~well_formed_xml(F.col("xml_texto")), F.lit("xml")))


def classify_changes(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The change log with a ``reason`` column (null when the change is valid); a checked log stays as it is."""
    return changes if "reason" in changes.columns else changes.withColumn("reason", change_reason(cfg))


def valid_changes(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    return classify_changes(changes, cfg).filter(F.col("reason").isNull()).drop("reason")


def once_per_seq(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: rows with equal seq are copies of one change."""
    return changes.dropDuplicates(["seq"])


def document_change_rejects(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """One row per invalid change (distinct seq) with the first rule it breaks."""
    bad = classify_changes(changes, cfg).filter(F.col("reason").isNotNull())
    return once_per_seq(bad.select("seq", "commit_id", "id_transaccion", "op", "reason"))


def current_state(valid: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply valid changes: per document the change with the greatest seq wins; a winning DELETE removes it.

    Gives ``id_transaccion`` and ``columns`` (all document columns by default). Only these
    are shuffled, so a count doesn't move the XML texts. ``max_by`` is combined map-side,
    so a document with a huge history is reduced before the shuffle; copies of one
    change carry equal rows, so they cannot disagree.
    """
    carried = [c for c in (DOC_COLUMNS if columns is None else columns) if c != "id_transaccion"]
    winners = valid.groupBy("id_transaccion").agg(
        F.max_by(F.struct(F.col("op").alias("_op"), *carried), F.col("seq")).alias("_w"))
    return winners.filter(F.col("_w._op") != "DELETE").select("id_transaccion", *[F.col("_w." + c).alias(c) for c in carried])


def document_history(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Valid changes once per seq without the wide columns, partitioned by document."""
    return (valid_changes(changes, cfg).select("id_transaccion", "seq", "op", "estado", "commit_ts", "observaciones")
            .repartition("id_transaccion").dropDuplicates(["id_transaccion", "seq"]))


def xml_document_current_state(changes: DataFrame, cfg: InvoiceConfig = DEFAULT, checked: DataFrame | None = None,
                               as_of: dt.datetime | None = None) -> DataFrame:
    """The current XML document table: one row per live document with its winning change's columns.

    Winners are picked from narrow rows, by document and seq; only their texts are fetched from
    ``changes``. ``checked`` is the log with its verdicts, so that nothing is parsed again. With
    ``as_of``, only changes committed by then count.
    """
    valid = valid_changes(changes if checked is None else checked, cfg)
    if as_of is not None:
        valid = valid.filter(F.col("commit_ts") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    winners = valid.groupBy("id_transaccion").agg(F.max(F.struct("seq", "op")).alias("_w")).filter("_w.op != 'DELETE'")
    return once_per_seq(changes.join(winners.select("_w.seq"), "seq", "left_semi")).select(*DOC_COLUMNS)


AUDIT_COLUMNS = ["seq", "id_transaccion", "prefijo", "numero", "xml_texto", "xml_cufe", "xml_qr", "estado",
                 "observaciones", "fecha_proceso"]


def audit_rows(valid: DataFrame) -> DataFrame:
    """Audit rows of valid inserts and updates, stamped with the commit time (not deduplicated)."""
    return (valid.filter(F.col("op").isin("INSERT", "UPDATE"))
            .select("seq", "id_transaccion", "prefijo", "numero", "xml_texto", "xml_cufe", "xml_qr", "estado",
                    "observaciones", F.col("commit_ts").alias("fecha_proceso")))


def document_audit_log(changes: DataFrame, cfg: InvoiceConfig = DEFAULT, checked: DataFrame | None = None) -> DataFrame:
    """One audit row per valid insert or update (once per seq); ``checked`` is the log with its verdicts, if at hand."""
    if checked is None:
        return once_per_seq(audit_rows(valid_changes(changes, cfg)))
    return once_per_seq(audit_rows(changes.join(valid_changes(checked, cfg).select("seq"), "seq", "left_semi")))


def notification_rows(valid: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Announcements: every valid insert, and valid updates whose new status is announced (1 or 7)."""
    announced = (F.col("op") == "INSERT") | ((F.col("op") == "UPDATE") & F.col("estado").isin(*cfg.announced_statuses))
    return valid.filter(announced).select(F.lit(cfg.notification_channel).alias("channel"),
                                          F.col("id_transaccion").cast("string").alias("payload"), "commit_id")


def document_notifications(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The notification feed: one row per distinct commit and announced document."""
    return notification_rows(valid_changes(changes, cfg), cfg).dropDuplicates(["commit_id", "payload"])


def document_status_daily(state: DataFrame) -> DataFrame:
    """Live documents per business date, store and status."""
    return state.groupBy("fecha_pos", "tienda_pos", "estado").agg(F.count(F.lit(1)).alias("documents"))


def document_status_counts(state: DataFrame) -> DataFrame:
    """Live documents per status."""
    return state.groupBy("estado").agg(F.count(F.lit(1)).alias("documents"))


def document_time_to_accept(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per document: time from its first insert to the first later status-1 update, and rejections between.

    The log is read and shuffled once; both dates are found over the document's own rows.
    """
    per_document = Window.partitionBy("id_transaccion")
    seq, update = F.col("seq"), F.col("op") == "UPDATE"
    rows = (document_history(changes, cfg)
            .withColumn("_i", F.min(F.when(F.col("op") == "INSERT", seq)).over(per_document))
            .withColumn("_a", F.min(F.when(update & (F.col("estado") == 1) & (seq > F.col("_i")), seq)).over(per_document)))
    rejected = update & (F.col("estado") == 7) & (seq > F.col("_i")) & (seq < F.col("_a"))
    return (rows.filter(F.col("_a").isNotNull()).groupBy("id_transaccion")
            .agg(F.max(F.when(seq == F.col("_i"), F.col("commit_ts"))).alias("inserted_at"),
                 F.max(F.when(seq == F.col("_a"), F.col("commit_ts"))).alias("accepted_at"),
                 F.count(F.when(rejected, 1)).alias("rejections_before"))
            .select("id_transaccion", "inserted_at", "accepted_at",
                    F.expr("timestampdiff(SECOND, inserted_at, accepted_at)").cast("bigint").alias("seconds"),
                    "rejections_before"))


def document_status_periods(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per document, every period it spent in one status: start, end (null while it lasts) and changes in it.

    A period starts with the document's first change, after a DELETE, or with another
    status, and ends where the next one starts or the document is deleted.
    """
    by_seq = Window.partitionBy("id_transaccion").orderBy("seq")
    same = (F.col("op") != "DELETE") & (F.lag("op").over(by_seq) != "DELETE") & (F.col("estado") == F.lag("estado").over(by_seq))
    rows = document_history(changes, cfg).withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)) \
        .withColumn("_period", F.sum("_new").over(by_seq))
    periods = rows.groupBy("id_transaccion", "_period").agg(
        F.min("seq").alias("start_seq"), F.min_by(F.struct("op", "estado", "commit_ts"), "seq").alias("_s"),
        F.count(F.lit(1)).alias("changes"))
    ended = F.lead("_s.commit_ts").over(Window.partitionBy("id_transaccion").orderBy("start_seq"))
    return (periods.withColumn("ended_at", ended).filter(F.col("_s.op") != "DELETE")
            .select("id_transaccion", "start_seq", F.col("_s.estado").alias("estado"),
                    F.col("_s.commit_ts").alias("started_at"), "ended_at",
                    F.timestamp_diff("SECOND", F.col("_s.commit_ts"), F.col("ended_at")).cast("bigint").alias("seconds"),
                    "changes"))


def document_acceptance_curve(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Share of documents still open after each number of hours, by the product-limit estimate.

    A document is followed from its first insert to its acceptance (status 1) or deletion. One
    that is still open, or was deleted, counts as at risk for as long as it could be watched.
    """
    end = changes.agg(F.max("commit_ts")).first()[0]
    last = F.lit(None if end is None else end.isoformat(sep=" ")).cast("timestamp_ntz")
    per_document, seq = Window.partitionBy("id_transaccion"), F.col("seq")
    closes = (F.col("op") == "DELETE") | ((F.col("op") == "UPDATE") & (F.col("estado") == 1))
    watched = (document_history(changes, cfg)
               .withColumn("_i", F.min(F.when(F.col("op") == "INSERT", seq)).over(per_document)).where(seq >= F.col("_i"))
               .groupBy("id_transaccion").agg(
                   F.min_by("commit_ts", "seq").alias("start"),
                   F.min(F.when(closes & (seq > F.col("_i")), F.struct("seq", "op", "commit_ts"))).alias("_end")))
    hours = F.greatest(F.timestamp_diff("HOUR", F.col("start"), F.coalesce("_end.commit_ts", last)), F.lit(0)).cast("bigint")
    per_hour = watched.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("documents"),
                                                         F.count_if(F.col("_end.op") == "UPDATE").alias("accepted"))
    # One row per hour that the log covers, however many documents there are.
    at_risk = F.sum("documents").over(Window.orderBy(F.desc("hours")))
    share = F.product(1 - F.col("accepted") / F.col("at_risk")).over(Window.orderBy("hours"))
    return per_hour.withColumn("at_risk", at_risk).withColumn("open_share", share).where("accepted > 0").select(
        "hours", "at_risk", "accepted", "open_share")


def documents_pending(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Live documents in status 0 or 2 whose last change is more than a day before the log's end.

    The log's end is one scalar (the greatest commit time), fetched first and
    used as a literal.
    """
    state = current_state(valid_changes(changes, cfg), ["estado", "commit_ts"])
    log_end = changes.agg(F.max("commit_ts")).first()[0]
    end = F.lit(None if log_end is None else log_end.isoformat(sep=" ")).cast("timestamp_ntz")
    pending = state.filter(F.col("estado").isin(0, 2) & (F.col("commit_ts") < end - F.expr("INTERVAL 24 HOURS")))
    if log_end is None:
        pending = pending.filter(F.lit(False))
    return pending.select("id_transaccion", "estado", F.col("commit_ts").alias("last_change_at"),
                          F.timestamp_diff("HOUR", F.col("commit_ts"), end).cast("bigint").alias("hours_waiting"))


def document_rejection_reasons(changes: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Status-7 updates counted by remark text."""
    rejected = document_history(changes, cfg).filter((F.col("op") == "UPDATE") & (F.col("estado") == 7))
    per_doc = rejected.groupBy("observaciones", "id_transaccion").agg(
        F.count(F.lit(1)).alias("changes"), F.max("commit_ts").alias("last_at"))
    return per_doc.groupBy("observaciones").agg(F.sum("changes").cast("bigint").alias("changes"),
                                                F.count(F.lit(1)).alias("documents"),
                                                F.max("last_at").alias("last_at"))


def shared_values(state: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` held by two or more live documents, with their ids ascending."""
    return (state.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("documents"), F.sort_array(F.collect_list("id_transaccion")).alias("ids"))
            .filter(F.col("documents") >= 2))


def duplicate_document_numbers(state: DataFrame) -> DataFrame:
    return shared_values(state, ["prefijo", "numero"])


def cufe_reuse(state: DataFrame) -> DataFrame:
    return shared_values(state.filter(F.col("xml_cufe").isNotNull()), ["xml_cufe"])


def document_keys(state: DataFrame, *columns: str) -> DataFrame:
    """The transaction key each live document covers, with further ``columns`` of the document."""
    return state.select(F.date_format("fecha_pos", "yyyyMMdd").alias("fecha_pos"),
                        F.col("tienda_pos").alias("almacen_pos"),
                        padded_number("terminal", 3).alias("terminal"),
                        padded_number("transaccion", 4).alias("transaccion"), *columns)


def sales_without_document(payments: DataFrame, fiscal: DataFrame, state: DataFrame) -> DataFrame:
    """Invoiceable transactions (tender and fiscal serial) that no live document covers."""
    invoiceable = payments.select(*K).distinct().join(fiscal.select(*K).distinct(), K, "left_semi")
    return invoiceable.join(document_keys(state), K, "left_anti")


def stored_invoice_daily_totals(json_documents: DataFrame) -> DataFrame:
    """Stored JSON invoices per business date and store: copies, payable amount, lines and distinct invoices."""
    df = json_documents.select(
        "fecha_pos", "tienda_pos", "prefijo", "consecutivo",
        F.get_json_object("json_texto", "$[0].payableAmountValue").try_cast("decimal(28,2)").alias("payable"),
        F.get_json_object("json_texto", "$[0].lineCountNumeric").try_cast("bigint").alias("lines"))
    per_invoice = df.groupBy("fecha_pos", "tienda_pos", "prefijo", "consecutivo").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("payable").alias("payable"), F.sum("lines").alias("lines"))
    return per_invoice.groupBy("fecha_pos", "tienda_pos").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("payable").cast("decimal(28,2)").alias("payable"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.when(F.col("prefijo").isNotNull() & F.col("consecutivo").isNotNull(), 1)).alias("distinct_invoices"))


def stored_invoice_duplicates(json_documents: DataFrame) -> DataFrame:
    """Invoices stored more than once: copies, id range and whether all copies carry the same JSON."""
    return (json_documents.groupBy("prefijo", "consecutivo")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id_transaccion").alias("min_id"),
                 F.max("id_transaccion").alias("max_id"),
                 (F.min("json_texto") == F.max("json_texto")).alias("same_json"))
            .filter(F.col("copies") >= 2))


def stored_invoice_lines(json_documents: DataFrame) -> DataFrame:
    """One row per line of each stored invoice, with typed amounts; broken JSON gives none.

    Numbers may be stored as JSON numbers or as text; absent keys and text that is no
    number give null. Of a line's taxes the first one counts.
    """
    element = F.col("_line")

    def text(path: str) -> Column:
        return F.try_variant_get(element, path, "string")

    def number(path: str, kind: str) -> Column:
        return F.round(F.trim(text(path)).try_cast("decimal(38,10)"), 2).try_cast(kind)

    lines = F.try_variant_get(F.try_parse_json("json_texto"), "$[0].lines", "array<variant>")
    return (json_documents.select("id_transaccion", "fecha_pos", "tienda_pos", F.posexplode(lines).alias("_p", "_line"))
            .select("id_transaccion", (F.col("_p") + 1).cast("int").alias("position"), "fecha_pos", "tienda_pos",
                    text("$.lineId").alias("line_id"), text("$.idStandardItemIdentificationValue").alias("codigo"),
                    text("$.lineItemDescription").alias("description"),
                    number("$.invoicedQuantityValue", "decimal(18,2)").alias("quantity"),
                    number("$.lineExtensionAmountInvoiceLineValue", "decimal(18,2)").alias("net"),
                    number("$.taxAmountTaxTotalInvoiceLineValue", "decimal(18,2)").alias("vat"),
                    number("$.priceAmountValue", "decimal(18,2)").alias("price"),
                    text("$.taxes[0].taxSchemeId").alias("tax_scheme"),
                    number("$.taxes[0].taxPercent", "decimal(5,2)").alias("tax_percent")))


JSON_STORE_COLUMNS = ["id_transaccion", "prefijo", "consecutivo", "json_texto", "fecha_pos", "transaccion",
                      "terminal", "tienda_pos"]


def json_store_candidates(invoices: DataFrame, cfg: InvoiceConfig = DEFAULT, *keep: str) -> DataFrame:
    """Invoice JSON shaped as document-store rows (without ids), with a ``reason`` for rejected rows and the columns ``keep``."""
    rows = invoices.select(
        F.col("prefijo"), F.col("consecutivo"), F.col("json_texto"),
        F.to_timestamp_ntz(F.col("fecha_pos"), F.lit("yyyyMMdd")).alias("fecha_pos"),
        padded_number("transaccion", 4).alias("transaccion"), padded_number("terminal", 4).alias("terminal"),
        F.col("almacen_pos").alias("tienda_pos"), *keep)
    short = ["transaccion", "terminal", "tienda_pos"]
    any_null = F.lit(False)
    for c in ["prefijo", "consecutivo", "json_texto", "fecha_pos", *short]:
        any_null = any_null | F.col(c).isNull()
    too_long = (F.length("prefijo") > cfg.prefix_max) | (F.length("consecutivo") > cfg.number_max)
    for c in short:
        too_long = too_long | (F.length(c) > cfg.short_field_max)
    reason = (F.when(any_null, F.lit("null")).when(too_long, F.lit("length"))
              .when(F.try_parse_json(F.col("json_texto")).isNull(), F.lit("json")))
    return rows.withColumn("reason", reason)


def assign_document_ids(accepted: DataFrame, last: int) -> DataFrame:
    """Give accepted rows ids continuing after ``last``, the stored maximum, in (date, store, till, txn) order.

    An id is ``last``, plus the rows of all earlier business dates, plus
    the rows of earlier (store, till) groups of the same date, plus the row number
    inside the group. Only the per-date totals (one row per business date) are
    ordered in a single window; groups are ordered per date and rows per group. Texts aren't needed and should stay away.
    """
    group = ["fecha_pos", "tienda_pos", "terminal"]
    counts = accepted.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    per_date = counts.groupBy("fecha_pos").agg(F.sum("_n").alias("_dn"))
    date_offsets = per_date.select("fecha_pos", F.coalesce(F.sum("_dn").over(
        Window.orderBy("fecha_pos").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_od"))
    group_offsets = counts.select(*group, F.coalesce(F.sum("_n").over(
        Window.partitionBy("fecha_pos").orderBy("tienda_pos", "terminal")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_og"))
    offsets = group_offsets.join(date_offsets, "fecha_pos", "inner")
    within = Window.partitionBy(*group).orderBy("transaccion", "prefijo", "consecutivo")
    numbered = accepted.withColumn("_rn", F.row_number().over(within)).join(offsets, group, "inner")
    return numbered.select((F.lit(last) + F.col("_od") + F.col("_og") + F.col("_rn")).cast("bigint")
                           .alias("id_transaccion"), *accepted.columns)
