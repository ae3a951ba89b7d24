"""Reference SQL of the queries, for DuckDB, used as independent tests.

Modules named ``*_sql`` beside the code they check hold the statements as
top-level constants and list them in ``REFERENCE_SQL``. Each statement reads
the stored tables as views under their own names.
"""

import importlib
import pkgutil

from marketlake import operators, plans, sources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query that has reference SQL."""
    out = {}
    for package in (operators, plans, sources):
        for mod in pkgutil.iter_modules(package.__path__, package.__name__ + "."):
            if mod.name.endswith("_sql"):
                out.update(importlib.import_module(mod.name).REFERENCE_SQL)
    return out
