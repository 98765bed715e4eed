"""Inputs: stored document tables and raw CSV uploads."""

from shipment_audit.sources.documents import Documents, normalise_document, read_documents

__all__ = [
    "Documents",
    "normalise_document",
    "read_documents",
]
