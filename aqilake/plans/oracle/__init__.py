"""SQL statements of what several queries return, over the same tables.

Each ``<query>.sql`` file beside this module states one query's result in
portable SQL (DuckDB dialect), with the tables registered as views under
their names.  ``{name}`` in a statement stands for the result of another one.
The test suite runs them against the Spark results.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map query name to its SQL text, for every ``.sql`` file of this package."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    for name, text in out.items():
        for other in re.findall(r"\{([a-z]\w+)\}", text):
            text = text.replace(f"{{{other}}}", f"({out[other]})")
        out[name] = text
    return out
