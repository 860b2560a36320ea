"""A small synthetic company dataset whose competencies and positions can be verified by hand."""

from pathlib import Path

from martwright.sources.tables import column_types
from tests.support import write_csv_files, write_table

# The knowledge required by competencies 1 to 8, the competencies required by positions 1 to 5,
# and the knowledge held by employees 1 to 7.
COMPETENCY_KNOWLEDGE = [
    [1, 2, 3],
    [4, 5],
    [1, 4, 5],
    [5, 6, 7],
    [1, 9],
    [8, 9],
    [4, 10],
    [4, 5],
]
POSITION_COMPETENCIES = [[2, 3], [2, 3], [5], [2], [3]]
EMPLOYEE_KNOWLEDGE = [
    [1, 4, 5],
    [1, 4, 5],
    [1, 2, 9],
    [5, 6, 7],
    [5, 6, 7],
    [4, 5, 10],
    [1, 2, 3],
]


def _to_link_rows(id_lists):
    return [
        (source_id, item)
        for source_id, items in enumerate(id_lists, start=1)
        for item in items
    ]


TABLES = {
    "knowledge": [(i, f"knowledge {i}") for i in range(1, 11)],
    "competencies": [(i, f"competency {i}") for i in range(1, 9)],
    "job_positions": [(i, f"position {i}") for i in range(1, 6)],
    "competency_knowledge": _to_link_rows(COMPETENCY_KNOWLEDGE),
    "position_competency": _to_link_rows(POSITION_COMPETENCIES),
    "employee_knowledge": [
        (i, f"employee {i}", item) for i, item in _to_link_rows(EMPLOYEE_KNOWLEDGE)
    ],
}


def save_as_parquet(folder: Path) -> str:
    """Write the six tables as Parquet and return the directory path."""
    for name, records in TABLES.items():
        write_table(
            folder, name, [dict(zip(column_types(name), record)) for record in records]
        )
    return str(folder)


def save_as_csv(folder: Path, **extra_lines: list[str]) -> str:
    """Write the six tables as CSV, with any extra lines appended, and return the directory path."""
    lines = {
        name: [",".join(map(str, record)) for record in records]
        + extra_lines.get(name, [])
        for name, records in TABLES.items()
    }
    return write_csv_files(folder, **lines)
