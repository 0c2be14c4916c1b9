"""Table jobs, exposed as functions that take a session and a folder of Parquet tables and return a DataFrame.

These are trial runs: the input folder is never modified, and all writes go to a scratch store in the shared
checkpoint folder. They are the quickest way to preview a job's effect on a set of tables. Where a result can be
expressed in SQL, a ``.sql`` file named after the function is in the same directory; see `load_equivalent_sql`.
"""

from datetime import datetime
from pathlib import Path
from string import Template

from stocktally.plans.runs import Run

# Trial runs share a fixed timestamp so that their results are comparable.
TRIAL_RUN = Run(datetime(2025, 5, 1))


def load_equivalent_sql(name: str) -> str:
    """Load the DuckDB statement that computes query ``name`` from views named after the tables.

    A ``$other`` placeholder in a SQL file expands to the statement of that name as a subquery.
    """
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return Template(path.read_text(encoding="utf-8")).substitute(_SubqueryResolver())


class _SubqueryResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{load_equivalent_sql(name)})"
