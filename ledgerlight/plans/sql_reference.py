"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements live in ``sql/*.sql`` beside this module, one per
``-- name:`` block.  ``{src}`` is the input folder and ``{other_name}``
inlines another statement (from any file) as a sub-query.  Tests run them with DuckDB
over the same parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")


@cache
def _blocks(group: str) -> dict[str, str]:
    text = (_DIR / f"{group}.sql").read_text()
    out = {}
    for part in re.split(r"^-- name: ", text, flags=re.M)[1:]:
        name, _, body = part.partition("\n")
        out[name.strip()] = body.strip().rstrip(";")
    return out


@cache
def _all_blocks() -> dict[str, str]:
    out: dict[str, str] = {}
    for path in sorted(_DIR.glob("*.sql")):
        out.update(_blocks(path.stem))
    return out


def names(group: str) -> list[str]:
    return list(_blocks(group))


def statement(group: str, name: str, src: str) -> str:
    """The statement ``name`` of ``group`` with sub-queries and the folder filled in."""
    blocks = {**_all_blocks(), **_blocks(group)}

    def fill(body: str) -> str:
        def sub(m: re.Match) -> str:
            key = m.group(1)
            if key == "src":
                return src.rstrip("/")
            return fill(blocks[key])
        return re.sub(r"\{([A-Za-z_]\w*)\}", sub, body)

    return fill(blocks[name])


def view_statement(group: str, name: str) -> str:
    """The statement over views named like the tables instead of parquet paths.

    Statements that depend on file row positions have no view form.
    """
    text = statement(group, name, "\u0000")
    if "file_row_number" in text:
        raise ValueError(f"{name} depends on file order and has no view form")
    return re.sub(r"read_parquet\('\u0000/(\w+)\.parquet'\)", r"\1", text)
