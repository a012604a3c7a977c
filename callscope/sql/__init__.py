"""DuckDB SQL stating what each query returns, one file per query.

Each file reads the source tables as views named after them (``segments``,
``queue_calls``, ``model_replies``, ``call_analyses``, ``analysts``,
``teams``).  The files are an independent statement of the results, used to
test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    files = resources.files(__name__)
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in sorted(files.iterdir(), key=lambda f: f.name) if f.name.endswith(".sql")}
