"""Jobs over a folder of landed tables: one function per query, taking a
SparkSession and the folder, returning a DataFrame.

Some queries also have reference SQL for DuckDB beside their code
(``<name>.sql``), stating what they return over the same tables; the tests
compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, for every ``<name>.sql`` in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
