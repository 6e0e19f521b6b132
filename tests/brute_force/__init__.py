"""Pure-Python reference implementations of the jobs, used to verify the Spark results.

Each function decorated with ``@expects`` is named after its job and returns dicts containing at
least that job's output columns. This package does not depend on the library under test.
"""

from tests.brute_force import auth, billing, orders, runs, stored
from tests.brute_force.tables import EXPECTED, Tables

__all__ = ["EXPECTED", "Tables", "auth", "billing", "orders", "runs", "stored"]
