"""Table-building jobs: each takes registries and landed tables and returns a DataFrame.

Some jobs have a reference query in DuckDB SQL beside their code (``<name>.sql``),
stating what the job returns over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
