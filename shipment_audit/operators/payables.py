"""Which invoices to pay or claim back, what was known when they were paid, disputed payables, unbilled freight, and documents without a receipt."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.functions import missing_as_zero, nan_to_null, own_key_if_missing
from shipment_audit.operators.reconcile import expected_amount
from shipment_audit.sources.documents import Documents

APPROVED = "Auto approve payment"


def latest_receipts(lr: DataFrame, *within: str) -> DataFrame:
    """Expected amount and packages of each shipment's receipt that arrived last, also for each value of the columns `within`.

    Of receipts that arrived together, the smallest amount counts, then the
    smallest number of packages.
    """
    # The largest negated amount is the smallest amount.
    order = F.struct("received_at", (-expected_amount()).alias("amount"), (-missing_as_zero("Package_Count")).alias("packages"))
    last = lr.where(F.col(schemas.KEY).isNotNull()).groupBy(schemas.KEY, *within).agg(F.max(order).alias("last"))
    return last.select(schemas.KEY, *within, (-F.col("last.amount")).alias("Expected_Amount"), (-F.col("last.packages")).alias("packages"))


def latest_carriers(lr: DataFrame, *within: str) -> DataFrame:
    """Expected amount and carrier of each shipment's last receipt, also for each value of the columns `within`.

    The receipt is that of `latest_receipts`; of equal ones, the first carrier by name counts.
    """
    ties = ["received_at", "amount", "packages"]
    receipts = lr.where(F.col(schemas.KEY).isNotNull()).select(
        schemas.KEY, *within, "received_at", (-expected_amount()).alias("amount"), (-missing_as_zero("Package_Count")).alias("packages"), "Transport_Company"
    )
    named = receipts.groupBy(schemas.KEY, *within, *ties).agg(F.min("Transport_Company").alias("Transport_Company"))
    last = named.groupBy(schemas.KEY, *within).agg(F.max(F.struct(*ties, "Transport_Company")).alias("last"))
    return last.select(schemas.KEY, *within, (-F.col("last.amount")).alias("Expected_Amount"), "last.Transport_Company")


def _decision(receipt: Column, repeated: Column, delivered: Column, complete: Column, tolerance: float) -> Column:
    """The first reason not to pay an invoice, or its approval; the conditions are never null."""
    return (
        F.when(~receipt, "No lorry receipt")
        .when(repeated, "Duplicate invoice")
        .when(~delivered, "Request POD confirmation")
        .when(~complete, "Verify package count")
        .when(F.abs(missing_as_zero("Subtotal") - F.col("Expected_Amount")) > tolerance, "Investigate invoice mismatch")
        .otherwise(APPROVED)
    )


def settle_invoices(docs: Documents, tolerance: float = 100.0) -> DataFrame:
    """Decide for every distinct invoice whether to pay it.

    An invoice is paid if it is the only one with its number, and if its
    shipment has a receipt, a confirmed delivery of as many packages as the
    receipt names, and an expected amount within `tolerance` of the amount
    before tax.  Otherwise the decision names the first of these that fails.
    `docs` must hold `received_at`.  Invoices that differ only in their arrival
    are one invoice, so repeated input rows change nothing.
    """
    receipts = latest_receipts(docs.lr)
    delivered = docs.pod.where(F.col("Status") == "Delivered").select(schemas.KEY, missing_as_zero("Received_Packages").alias("received")).distinct()
    complete = delivered.join(receipts, schemas.KEY).groupBy(schemas.KEY).agg(F.bool_or(F.col("received") == F.col("packages")).alias("complete"))
    shipments = receipts.join(complete, schemas.KEY, "left").withColumnRenamed(schemas.KEY, "shipment")

    names = schemas.names(schemas.INVOICE_COLUMNS)
    invoices = docs.invoice.select(*names).distinct()
    numbers = invoices.where(F.col("Invoice_ID").isNotNull()).groupBy(F.col("Invoice_ID").alias("number"))
    repeated = numbers.agg(F.count("*").alias("uses")).where("uses > 1")

    known = invoices.join(shipments, own_key_if_missing(schemas.KEY, *names) == F.col("shipment"), "left")
    known = known.join(repeated, own_key_if_missing("Invoice_ID", *names) == F.col("number"), "left")
    complete = F.coalesce("complete", F.lit(False))
    decision = _decision(F.col("shipment").isNotNull(), F.col("number").isNotNull(), F.col("complete").isNotNull(), complete, tolerance)
    return known.select(
        schemas.KEY, "Invoice_ID", "Carrier_Name", "Subtotal", "Total_Invoice_Amount", "Expected_Amount", decision.alias("Decision")
    )


def audit_payments(docs: Documents, payables: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """What `settle_invoices` would have said about each payment on the day it was made, and how often it was paid before.

    Only documents received by that day count, so an invoice that is approved
    today may have been paid without proof.  No day is replayed: each fact a
    decision rests on is dated with the day from which it was known, and
    compared with the day of payment.  `Decisions` is empty for payments whose
    invoice had not arrived.  `docs` must hold `received_at`; repeated
    documents change nothing.
    """
    paid = payables.where(F.col("Paid_Date").isNotNull()).select("payable_id", schemas.KEY, "Invoice_ID", "Vendor_Name", nan_to_null("Amount_Due").alias("Amount_Due"), "Paid_Date")
    paid = paid.withColumn("day", F.to_date("Paid_Date"))
    arrived = F.to_date("received_at")
    item = [schemas.KEY, "Invoice_ID"]

    # Windows run over one row for each calendar day of a key.
    receipts = latest_receipts(docs.lr.withColumn("since", arrived), "since")
    receipts = receipts.withColumn("until", F.lead("since").over(Window.partitionBy(schemas.KEY).orderBy("since")))
    invoices = docs.invoice.groupBy(*schemas.names(schemas.INVOICE_COLUMNS)).agg(F.min(arrived).alias("billed"))
    so_far = F.sum("n").over(Window.partitionBy("Invoice_ID").orderBy("billed"))
    numbers = invoices.where(F.col("Invoice_ID").isNotNull()).groupBy("Invoice_ID", "billed").agg(F.count("*").alias("n")).withColumn("uses", so_far)
    repeated = numbers.where("uses > 1").groupBy("Invoice_ID").agg(F.min("billed").alias("repeated"))
    complete = docs.pod.where(F.col("Status") == "Delivered").groupBy(schemas.KEY, missing_as_zero("Received_Packages").alias("packages")).agg(F.min(arrived).alias("complete"))
    delivered = complete.groupBy(schemas.KEY).agg(F.min("complete").alias("delivered"))

    asked = paid.select(*item, "day").distinct().join(invoices.select(*item, "Subtotal", "billed"), item).where("billed <= day")
    valid = (F.col("a.day") >= F.col("r.since")) & (F.col("r.until").isNull() | (F.col("a.day") < F.col("r.until")))
    known = asked.alias("a").join(receipts.alias("r"), (F.col(f"a.{schemas.KEY}") == F.col(f"r.{schemas.KEY}")) & valid, "left").select("a.*", "Expected_Amount", "packages")
    known = known.join(repeated, "Invoice_ID", "left").join(delivered, schemas.KEY, "left").join(complete, [schemas.KEY, "packages"], "left")
    by_then = [F.coalesce(F.col(c) <= F.col("day"), F.lit(False)) for c in ("repeated", "delivered", "complete")]
    decision = _decision(F.col("Expected_Amount").isNotNull(), *by_then, tolerance)
    decided = known.groupBy(*item, "day").agg(F.array_sort(F.collect_set(decision)).alias("Decisions"))

    # A payment without a shipment or invoice number repeats none.
    same = [F.when(F.col(schemas.KEY).isNull() | F.col("Invoice_ID").isNull(), F.col("payable_id")), F.col(schemas.KEY), F.col("Invoice_ID")]
    earlier = F.row_number().over(Window.partitionBy(*same).orderBy("Paid_Date", "payable_id")) - 1
    return paid.withColumn("Earlier_Payments", earlier.cast("long")).join(decided, [*item, "day"], "left").select(
        "payable_id", "Vendor_Name", "Amount_Due", "Paid_Date", F.coalesce("Decisions", F.array().cast("array<string>")).alias("Decisions"), "Earlier_Payments"
    )


def disputed_ageing(payables: DataFrame, settled: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Number and amount of open payables in dispute, per vendor and days overdue.

    A payable is in dispute if any invoice of its shipment and number is not
    approved in `settled` (see `settle_invoices`).  It is open if it was booked
    by `as_of` and not paid by then; by default that is the day of the latest booking.
    """
    booked, paid = F.to_date("recorded_at"), F.to_date("Paid_Date")
    day = F.lit(as_of or payables.agg(F.max(booked)).first()[0]).cast("date")
    disputed = settled.where(F.col("Decision") != APPROVED).select(schemas.KEY, "Invoice_ID").distinct()
    items = payables.where((booked <= day) & (paid.isNull() | (paid > day))).join(disputed, [schemas.KEY, "Invoice_ID"], "left_semi")
    overdue = F.datediff(day, F.to_date("Due_Date"))
    bucket = (
        F.when(overdue.isNull(), "No due date")
        .when(overdue <= 0, "Not due")
        .when(overdue <= 30, "1-30")
        .when(overdue <= 60, "31-60")
        .when(overdue <= 90, "61-90")
        .otherwise("Over 90")
    )
    return items.groupBy("Vendor_Name", bucket.alias("Bucket")).agg(
        F.count("*").alias("Items"), F.sum(missing_as_zero("Amount_Due")).alias("Open_Amount")
    )


def unmatched_documents(docs: Documents) -> DataFrame:
    """Delivery proofs and invoices without a receipt, with the receipt key they probably meant.

    A key is suggested if it differs only in letter case or surrounding
    spaces; of several, the smallest.  Repeated rows are kept.
    """
    proofs = docs.pod.select(
        F.lit("POD").alias("Document"), schemas.KEY, F.col("Delivery_ID").alias("Document_ID"), F.lit(None).cast("double").alias("Total_Invoice_Amount")
    )
    invoices = docs.invoice.select(F.lit("INVOICE").alias("Document"), schemas.KEY, F.col("Invoice_ID").alias("Document_ID"), "Total_Invoice_Amount")
    documents = proofs.union(invoices)
    receipts = docs.lr.select(F.col(schemas.KEY).alias("receipt")).where("receipt is not null").distinct()
    plain = F.lower(F.trim("receipt")).alias("plain")
    meant = receipts.groupBy(plain).agg(F.min("receipt").alias("Suggested_Shipment_ID"))

    key = own_key_if_missing(schemas.KEY, *documents.columns)
    unmatched = documents.join(receipts, key == F.col("receipt"), "left_anti")
    suggested = unmatched.join(meant, F.lower(F.trim(key)) == F.col("plain"), "left")
    return suggested.select("Document", schemas.KEY, "Document_ID", "Total_Invoice_Amount", "Suggested_Shipment_ID")


def claim_overbilling(docs: Documents, payables: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """Shipments billed for more than their receipt in total, with what to claim back and what was paid.

    All distinct invoices of a shipment count together, so a shipment billed
    twice under different numbers is found even if each invoice is right by
    itself.  Only `Paid_Amount` includes tax.  `docs` must hold `received_at`.
    """
    invoices = docs.invoice.select(*schemas.names(schemas.INVOICE_COLUMNS)).distinct()
    billed = invoices.groupBy(schemas.KEY).agg(F.count("*").alias("Invoices"), F.sum(missing_as_zero("Subtotal")).alias("Billed_Amount"))
    claims = billed.join(latest_carriers(docs.lr), schemas.KEY).withColumn("Claim", F.col("Billed_Amount") - F.col("Expected_Amount"))
    paid = payables.where(F.col("Paid_Date").isNotNull()).groupBy(schemas.KEY).agg(F.sum(missing_as_zero("Amount_Due")).alias("paid"))
    return claims.where(F.col("Claim") > tolerance).join(paid, schemas.KEY, "left").select(
        schemas.KEY, "Transport_Company", "Invoices", "Billed_Amount", "Expected_Amount", "Claim", F.coalesce("paid", F.lit(0.0)).alias("Paid_Amount")
    )


def accrue_unbilled_freight(docs: Documents) -> DataFrame:
    """Freight delivered but not yet billed, per carrier at the end of every month.

    A month sees only documents received by its end, so later ones never change
    it.  Each receipt counts from the month when its shipment was known to be
    delivered until a newer receipt or the first invoice arrives.  Such spans
    are added up by carrier before they are laid out month by month.  `docs`
    must hold `received_at`.
    """
    month = (F.year("received_at") * 12 + F.month("received_at") - 1).alias("month")
    arrivals = [df.select(month) for df in (docs.lr, docs.pod, docs.invoice)]
    last = arrivals[0].union(arrivals[1]).union(arrivals[2]).agg(F.max("month")).first()[0]
    if last is None:
        last = 0
    # At most one receipt for each shipment and month is left here.
    receipts = latest_carriers(docs.lr.withColumn("month", month), "month")
    newer = F.lead("month").over(Window.partitionBy(schemas.KEY).orderBy("month"))
    delivered = docs.pod.where(F.col("Status") == "Delivered").groupBy(schemas.KEY).agg(F.min(month).alias("delivered"))
    billed = docs.invoice.groupBy(schemas.KEY).agg(F.min(month).alias("billed"))
    known = receipts.withColumn("newer", newer).join(delivered, schemas.KEY).join(billed, schemas.KEY, "left")
    span = known.select("Transport_Company", "Expected_Amount", F.greatest("month", "delivered").alias("first"), F.least("newer", "billed", F.lit(last + 1)).alias("end"))
    spans = span.where("first < end").groupBy("Transport_Company", "first", "end").agg(F.count("*").alias("n"), F.sum("Expected_Amount").alias("amount"))
    months = spans.withColumn("month", F.explode(F.sequence(F.col("first"), F.col("end") - 1)))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.groupBy(name.alias("Month"), "Transport_Company").agg(F.sum("n").alias("Shipments"), F.sum("amount").alias("Accrued_Amount"))
