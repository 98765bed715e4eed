"""Incremental matching: daily upserts and a Structured Streaming job."""

from shipment_audit.streaming.store import MatchedStore, MATCH_RESULT_COLUMNS

__all__ = ["MatchedStore", "MATCH_RESULT_COLUMNS"]
