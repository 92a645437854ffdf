"""Python row types for the input tables, with helpers to read and write them as Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from revlake.sources.inputs import (
    BRANCH_CHANGES,
    CAPTURES,
    CHANGES,
    DOCUMENTS,
    REPOS,
    InputTable,
)


def day(number: float) -> datetime:
    """Convert a day number to a timestamp, where day 1 is 2025-01-01."""
    return datetime(2024, 12, 31) + timedelta(days=number)


class Repo(NamedTuple):
    repo_id: int
    owner_name: str | None = "owner"
    repo_name: str = "name"
    created_at: datetime = day(-400)


class Capture(NamedTuple):
    file_id: int
    path: str | None = "f"
    content: str | None = ""
    captured_at: datetime = day(0)
    repo_id: int = 1


class Change(NamedTuple):
    change_id: int
    path: str | None = "f"
    content: str | None = ""
    committed_at: datetime | None = day(1)
    pushed_at: datetime = day(1)
    change_type: str | None = "edit"
    repo_id: int = 1


class Document(NamedTuple):
    doc_id: int
    source: str | None
    text: str | None


_ROW_TYPES = [
    (REPOS, Repo),
    (CAPTURES, Capture),
    (CHANGES, Change),
    (DOCUMENTS, Document),
    (BRANCH_CHANGES, Change),
]


@dataclass(frozen=True)
class Tables:
    repos: Sequence[Repo] = ()
    captures: Sequence[Capture] = ()
    changes: Sequence[Change] = ()
    documents: Sequence[Document] = ()
    branch_changes: Sequence[Change] = ()

    @classmethod
    def read(cls, folder: str) -> Tables:
        def read_rows(table: InputTable, row_type: type) -> list:
            arrow_table = pq.read_table(
                Path(folder, table.file_name), columns=table.schema.names
            )
            return [row_type(**row) for row in arrow_table.to_pylist()]

        return cls(*(read_rows(table, row_type) for table, row_type in _ROW_TYPES))

    def write(self, folder: Path, files_per_table: int = 1) -> str:
        for (table, _), rows in zip(_ROW_TYPES, vars(self).values()):
            for part in range(files_per_table):
                add_file(folder, table, rows[part::files_per_table])
        return str(folder)


def add_file(folder: Path | str, table: InputTable, rows: Sequence[NamedTuple]) -> Path:
    """Append ``rows`` to ``table`` as a new Parquet part file and return its path."""
    table_dir = Path(folder, table.file_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    schema = to_arrow_schema(table.schema.toNullable())
    pq.write_table(
        pa.Table.from_pylist([row._asdict() for row in rows], schema), part_file
    )
    return part_file
