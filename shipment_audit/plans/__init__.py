"""Jobs composed from the operators: scoring, batch reconciliation, reports."""
