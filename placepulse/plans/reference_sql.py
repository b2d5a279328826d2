"""Plain-SQL statements of jobs whose result SQL can state, kept beside the jobs.

Each ``<job>.sql`` file in this folder (and each statement of
``spatial_sql.py``) computes, over the input tables
registered as views under their own names, the same rows as the job of
that name.  They serve as an independent check of the DataFrame code.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text: every ``.sql`` file beside the job modules and the placement statements."""
    from .spatial_sql import SPATIAL_SQL

    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    out.update(SPATIAL_SQL)
    return out
