"""The `.sql` files beside the queries: what each returns, stated a second time for DuckDB.

They assume the tables as views under their names. A file that starts with `-- uses: a, b` builds on the
files `a.sql` and `b.sql`, which it reads like tables. `$white_space` stands for the characters to trim.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from lotatlas.functions.text import WHITE_SPACE


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    """`name` preceded by all that it builds on."""
    header = re.match(r"-- uses: (.*)", _files()[name].read_text("utf-8"))
    used = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [*(part for other in used for part in _resolve_dependencies(other)), name]
        )
    )


def has_sql_statement(name: str) -> bool:
    """Whether the query of that name is also stated in SQL."""
    return name in _files()


def statement(name: str) -> str:
    """One self-contained statement for the query of that name."""
    parts = ",\n".join(
        f"{part} AS (\n{_files()[part].read_text('utf-8')})"
        for part in _resolve_dependencies(name)
    )
    white_space = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
    return f"WITH {parts}\nSELECT * FROM {name}".replace("$white_space", white_space)
