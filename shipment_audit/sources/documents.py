"""Stored document tables (one Parquet dataset per document type)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.functions import nan_to_null
from shipment_audit.plans.storage import path_exists

LR_TABLE = "lorry_receipts"
POD_TABLE = "delivery_proofs"
INVOICE_TABLE = "freight_invoices"
UPLOADS_TABLE = "csv_uploads"


@dataclass(frozen=True)
class Documents:
    """The three document tables of one batch, and the declared columns that their source lacks."""

    lr: DataFrame
    pod: DataFrame
    invoice: DataFrame
    absent: frozenset[str] = frozenset()


def normalise_document(df: DataFrame, columns, keep=(), complete: bool = True) -> DataFrame:
    """Select the declared columns by name, with NaN numbers turned into null.

    Declared columns missing from `df` are a plan-time error naming them, or
    null if the table need not be `complete`.  Extra names in `keep` (such as an arrival timestamp) are carried along.
    """
    missing = [name for name, _ in columns if name not in df.columns]
    if missing and complete:
        raise ValueError(f"document table lacks columns: {', '.join(missing)}")
    out = []
    for name, kind in columns:
        c = (F.lit(None) if name in missing else F.col(name)).cast(kind)
        out.append((nan_to_null(c) if kind == "double" else c).alias(name))
    out.extend(F.col(k) for k in keep if k in df.columns)
    return df.select(*out)


def read_documents(spark: SparkSession, folder: str, keep_arrival: bool = False, complete: bool = True) -> Documents:
    """Read `lorry_receipts`, `delivery_proofs` and `freight_invoices` under `folder`.

    Only declared columns are selected, so the Parquet scans read exactly
    what later stages need (Catalyst prunes further).  Unless the folder must be
    `complete`, proofs or invoices may be absent, and so may columns: `absent`
    then names them, and gaps that need them are 0.
    """
    keep = ("received_at",) if keep_arrival else ()
    absent: set[str] = set()

    def load(table, columns):
        path = f"{folder}/{table}.parquet"
        if not complete and table != LR_TABLE and not path_exists(spark, path):
            absent.update(name for name, _ in columns[1:])
            extra = ", received_at timestamp_ntz" if keep else ""
            return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns) + extra)
        stored = spark.read.parquet(path)
        absent.update(name for name, _ in columns if name not in stored.columns)
        return normalise_document(stored, columns, keep, complete)

    lr, pod, invoice = load(LR_TABLE, schemas.LR_COLUMNS), load(POD_TABLE, schemas.POD_COLUMNS), load(INVOICE_TABLE, schemas.INVOICE_COLUMNS)
    return Documents(lr=lr, pod=pod, invoice=invoice, absent=frozenset(absent))
