"""Reference SQL (DuckDB dialect) stating what each query returns.

`reference_sql()` maps a query name to a complete statement over the
document tables registered as views under their table names.  The
statements are independent restatements of the rules, used by the tests to
check the Spark operators.
"""

from __future__ import annotations


def reference_sql(include_partial: bool = False) -> dict[str, str]:
    """Statements by query name; `include_partial` adds those that omit free-text columns."""
    from shipment_audit.sql.reference import PARTIAL, STATEMENTS

    return {k: v for k, v in STATEMENTS.items() if include_partial or k not in PARTIAL}
