"""Build small document tables from dictionaries (missing fields are null)."""

from shipment_audit import schemas
from shipment_audit.sources.documents import Documents


def table(spark, columns, rows):
    names = schemas.names(columns)
    data = [tuple(r.get(n) for n in names) for r in rows]
    ddl = ", ".join(f"{n} {k}" for n, k in columns)
    return spark.createDataFrame(data, ddl)


def documents(spark, lr=(), pod=(), invoice=()):
    return Documents(
        lr=table(spark, schemas.LR_COLUMNS, list(lr)),
        pod=table(spark, schemas.POD_COLUMNS, list(pod)),
        invoice=table(spark, schemas.INVOICE_COLUMNS, list(invoice)),
    )
