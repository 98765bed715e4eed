"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from shipment_audit.functions.columns import (
    clamp,
    floor_at_zero,
    lane,
    missing_as_zero,
    nan_to_null,
    own_key_if_missing,
    parse_document_time,
    python_round_text,
    rounded_like_python,
    thousands,
    truncated_integer_text,
    whole_days_between,
)

__all__ = [
    "clamp",
    "floor_at_zero",
    "lane",
    "missing_as_zero",
    "nan_to_null",
    "own_key_if_missing",
    "parse_document_time",
    "python_round_text",
    "rounded_like_python",
    "thousands",
    "truncated_integer_text",
    "whole_days_between",
]
