"""ledgerlens: card-transaction risk scoring as composable Spark DataFrame jobs.

Raw transaction files are landed and staged, a quality gate splits clean rows
from quarantined ones, per-customer window features are derived, a saved or
freshly fitted logistic model scores every clean row, and a scored mart is
published with filterable measures and role-scoped views.  Every step is a
DataFrame-to-DataFrame function, so the same code runs on a laptop and on a
large cluster.
"""

__version__ = "0.1.0"
