"""Validation, document lifecycle and document-analytics jobs.

Document reports read the checked change log. ``checked`` names the folder in which
``checked_change_log_load`` keeps it; by default the log at ``location`` is checked by the first report
on it, and the others use that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillflow import schemas
from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K
from tillflow.operators import documents as dc
from tillflow.operators import fiscal as fis
from tillflow.operators import invoice as inv
from tillflow.operators import links, packets, seals
from tillflow.operators import payments as pay
from tillflow.session import new_run_dir
from tillflow.sources import validation as val
from tillflow.sources.tables import Sources
from tillflow.streaming.changelog import checked_log, load_checked_log
from tillflow.streaming.tables import publish, published, written

DEFAULT_AS_OF = dt.datetime(2026, 8, 15, 0, 0, 0)


def _validated(spark: SparkSession, df: DataFrame, reason, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    val.split_clean(val.classify(df, reason), f"{run}/clean", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def pos_lines_validation(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined sale lines with the first broken rule; clean lines are written by business date."""
    df = Sources(spark, location).pos_lines
    out = _validated(spark, df, val.pos_lines_reason(), "pos_lines_validation")
    return out.select(*[f.name for f in schemas.POS_LINES.fields], "reason")


def pos_payments_validation(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined tender entries with the first broken rule; clean entries are written by business date."""
    df = Sources(spark, location).pos_payments
    out = _validated(spark, df, val.pos_payments_reason(), "pos_payments_validation")
    return out.select(*[f.name for f in schemas.POS_PAYMENTS.fields], "reason")


def checked_change_log_load(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                            store: str | None = None) -> DataFrame:
    """Check the changes that the table in ``store`` lacks, and return all of it: every change with its verdict.

    ``store`` is a folder that later runs may name again (a new one by default).
    """
    return load_checked_log(spark, location, store or new_run_dir(spark, "checked_change_log_load"), cfg)


def document_change_rejects(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Invalid change-log rows with the first rule they break."""
    return dc.document_change_rejects(checked_log(spark, location, cfg, checked), cfg)


def xml_document_current_state(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                               store: str | None = None, checked: str | None = None) -> DataFrame:
    """The current XML document table, which replaces the one in ``store`` at once.

    ``store`` is a folder that later runs may name again (a new one by default). Rejected
    changes are written beside the table; readers see both once they are complete.
    """
    log = checked_log(spark, location, cfg, checked)
    root = store or new_run_dir(spark, "xml_document_current_state")
    publish(spark, root, {"xml_documents": dc.xml_document_current_state(Sources(spark, location).document_changes, cfg, log),
                          "rejects": dc.document_change_rejects(log, cfg)})
    return published(spark, root, "xml_documents", schemas.XML_DOCUMENTS)


def document_audit_log(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Audit rows of every valid insert and update."""
    return dc.document_audit_log(Sources(spark, location).document_changes, cfg, checked_log(spark, location, cfg, checked))


def document_notifications(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """The notification feed of inserted and accepted/rejected documents."""
    return dc.document_notifications(checked_log(spark, location, cfg, checked), cfg)


def live_documents(spark: SparkSession, location: str, columns: list[str], cfg: InvoiceConfig = DEFAULT,
                   checked: str | None = None) -> DataFrame:
    """``id_transaccion`` and ``columns``, other than the text, of every live document."""
    return dc.current_state(dc.valid_changes(checked_log(spark, location, cfg, checked), cfg), columns)


def document_status_daily(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Live documents per business date, store and status."""
    return dc.document_status_daily(live_documents(spark, location, ["fecha_pos", "tienda_pos", "estado"], cfg, checked))


def document_time_to_accept(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Time from creation to first acceptance of each document."""
    return dc.document_time_to_accept(checked_log(spark, location, cfg, checked), cfg)


def document_status_periods(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Every period that a document spent in one status."""
    return dc.document_status_periods(checked_log(spark, location, cfg, checked), cfg)


def documents_pending(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Live documents waiting in status 0 or 2 for more than a day."""
    return dc.documents_pending(checked_log(spark, location, cfg, checked), cfg)


def document_rejection_reasons(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Status-7 updates counted by remark."""
    return dc.document_rejection_reasons(checked_log(spark, location, cfg, checked), cfg)


def duplicate_document_numbers(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Fiscal numbers held by more than one live document."""
    return dc.duplicate_document_numbers(live_documents(spark, location, ["prefijo", "numero"], cfg, checked))


def cufe_reuse(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Unique invoice codes carried by more than one live document."""
    return dc.cufe_reuse(live_documents(spark, location, ["xml_cufe"], cfg, checked))


def document_state_as_of(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """The XML document table as it stood at ``as_of``."""
    return dc.xml_document_current_state(Sources(spark, location).document_changes, cfg,
                                         checked_log(spark, location, cfg, checked), as_of)


def document_acceptance_curve(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """How likely a document is still not accepted after each number of hours, open cases included."""
    return dc.document_acceptance_curve(checked_log(spark, location, cfg, checked), cfg)


def linked_documents(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Groups of stored JSON invoices and live XML documents that share a number, a sale or a CUFE."""
    columns = ["prefijo", "numero", "fecha_pos", "tienda_pos", "terminal", "transaccion", "xml_cufe"]
    return links.linked_documents(Sources(spark, location).json_documents, live_documents(spark, location, columns, cfg, checked))


def audit_log_daily_seal(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, store: str | None = None,
                         checked: str | None = None) -> DataFrame:
    """Seal each day of the audit log with one hash; ``store`` keeps the hashes that proofs need.

    See ``tillflow.operators.seals`` for a row's proof and its verification.
    """
    root = store or new_run_dir(spark, "audit_log_daily_seal")
    audit = document_audit_log(spark, location, cfg, checked).select(*dc.AUDIT_COLUMNS)
    seals.seal_days(audit, root).write.parquet(f"{root}/days")
    return spark.read.schema("audit_date date, audit_rows long, root string").parquet(f"{root}/days")


def invoice_submission_packets(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Pack the stored JSON invoices for submission, write them by packet, and return the manifest.

    ``output`` gets the invoices by business date and packet, each packet in one file, and the manifest.
    """
    output = output or new_run_dir(spark, "invoice_submission_packets")
    stored = Sources(spark, location).json_documents
    packed = written(packets.pack_invoices(stored), "packed")
    texts = stored.select("id_transaccion", "prefijo", "consecutivo", "json_texto")
    (packed.join(texts, "id_transaccion").repartition("fecha_pos", "packet").sortWithinPartitions("fecha_pos", "packet", "id_transaccion")
     .write.partitionBy("fecha_pos").parquet(f"{output}/invoices"))
    manifest = packets.packet_manifest(packed)
    manifest.write.parquet(f"{output}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output}/manifest")


def sales_without_document(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, checked: str | None = None) -> DataFrame:
    """Invoiceable transactions that never got a live XML document."""
    src = Sources(spark, location)
    live = live_documents(spark, location, ["fecha_pos", "tienda_pos", "terminal", "transaccion"], cfg, checked)
    return dc.sales_without_document(pay.keyed_payments(src.pos_payments, partition=False),
                                     fis.keyed_fiscal(src.fiscal_serials), live)


def stored_invoice_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Stored JSON invoices totalled per business date and store."""
    return dc.stored_invoice_daily_totals(Sources(spark, location).json_documents)


def stored_invoice_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Invoices stored more than once under different ids."""
    return dc.stored_invoice_duplicates(Sources(spark, location).json_documents)


def stored_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """The lines of every stored JSON invoice as a typed table."""
    return dc.stored_invoice_lines(Sources(spark, location).json_documents)


def judged_invoices(facts: DataFrame, last: int, cfg: InvoiceConfig = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check the invoices that ``facts`` give as documents, and number the accepted ones after ``last``.

    Returns ``facts``, stored for a second use, and the accepted and the rejected documents without
    their texts. A text is made twice, for the check and for the store, as it is far larger than its facts.
    """
    facts = written(facts.withColumn("_invoice", F.struct(*K)), "invoice_facts")
    judged = written(dc.json_store_candidates(inv.invoice_text(facts, cfg, "_invoice"), cfg, "_invoice").drop("json_texto"), "judged")
    accepted = written(dc.assign_document_ids(judged.filter("reason is null").drop("reason"), last), "numbered")
    return facts, accepted, judged.filter("reason is not null")


def store_documents(facts: DataFrame, documents: DataFrame, path: str, cfg: InvoiceConfig = DEFAULT, mode: str = "overwrite") -> None:
    """Write ``documents`` with their texts by business date; the texts are made from ``facts`` while they are written."""
    columns = [c for c in documents.columns if c not in ("_invoice", "fecha_pos")]
    wanted = documents.select("_invoice", F.col("fecha_pos").alias("_date"), F.struct(*columns).alias("_document"))
    texts = inv.invoice_text(inv.arranged(facts.join(wanted, "_invoice"), "_date"), cfg, "_date", "_document")
    inv.write_by_date(texts.select("_document.*", "json_texto", F.col("_date").alias("fecha_pos")), path, mode)


def json_document_store_append(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                               store: str | None = None) -> DataFrame:
    """Append every invoiceable transaction's JSON invoice to the document store.

    ``store`` is a folder that later runs may name again (a new one by default). Rows
    failing the null, length or JSON checks go to a rejects folder; accepted rows get ids
    after the greatest one stored, in ``json_documents`` or by earlier runs, and are
    appended partitioned by business date. Returns the appended rows.
    """
    src = Sources(spark, location)
    run = new_run_dir(spark, "json_document_store_append")
    target = f"{store or run}/json_documents"
    stored = src.json_documents.select("id_transaccion")
    try:
        stored = stored.union(spark.read.schema(schemas.JSON_DOCUMENTS).parquet(target).select("id_transaccion"))
    except AnalysisException:  # nothing was appended yet
        pass
    last = stored.agg(F.max("id_transaccion")).first()[0] or 0
    facts, accepted, rejected = judged_invoices(inv.invoice_facts(inv.parts_from_sources(src, cfg), cfg), last, cfg)
    store_documents(facts, rejected, f"{run}/rejects", cfg)
    store_documents(facts, accepted, target, cfg, "append")
    return spark.read.schema(schemas.JSON_DOCUMENTS).parquet(target).filter(F.col("id_transaccion") > last) \
        .select(*dc.JSON_STORE_COLUMNS)
