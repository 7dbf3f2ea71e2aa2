"""Oracle SQL kept beside the jobs, used by the tests as independent checks.

Each ``<job>.sql`` file in this folder is DuckDB SQL over the raw bank tables
(registered as views under their table names) that states what the job of
the same name returns.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_oracles() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
