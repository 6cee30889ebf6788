"""ledgerflow: a Spark-native sales warehouse built from ERP extracts.

The package turns raw weekly and monthly ERP extracts (transaction headers and
lines, customers, items, business units, FX rates, budgets and access rules)
into a historized sales warehouse: type-2 dimension histories, an incrementally
loaded transaction-line fact with hard deletes, monthly frozen snapshots,
multi-currency conversion, a fiscal calendar, row-level security and
data-quality checks.

Layout:

- ``functions``: column-level helpers (hash keys, dates, text).
- ``sources``: readers with declared schemas, extract state, storage, JDBC.
- ``operators``: reusable DataFrame -> DataFrame operators.
- ``plans``: the warehouse itself, composed from operators, and one function
  per published query.
- ``streaming``: Structured Streaming versions of the repeated loads.
"""

from ledgerflow.config import Settings

__all__ = ["Settings"]
