"""Small raw tables sampled from short lists of edge-case values, so ties and nulls are frequent.

All names, addresses and passports are synthetic, and many strings are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from martwright.sources.tables import SCHEMAS
from tests.support import write_table

LARGE_ID = 2**63 - 10

TEXTS = [
    None,
    "",
    " ",
    "Аа",
    "аа",
    "Аа ",
    ' "а, б" ',
    "а\nб",
    "а\r\nб",
    "а\\",
    "<а & б>",
    "😀",
    "ｚ",
]
MEANS = [
    None,
    "",
    "1,5",
    "1.5",
    "7",
    " 7,25 ",
    ",5",
    "5,",
    "-1",
    "2,5E-02",
    "1,204,5",
    "нет",
]
MEANS += ["1e39", "NaN", "1f", "0x1p3", "３", "3\n", "\t3", "+4"]
GRADES = [None, "2", "3", "4", "5"] * 3 + [
    "1",
    "10",
    "05",
    " 5",
    "4 ",
    "3\n",
    "",
    "2" * 14,
    "4,0",
]
RARE_GRADES = ["зачтено", "５"]

TOWNS = [
    "Ан",
    "Бор",
    "Верхний Бор",
    "Бор дальний",
    "Усть-Ан",
    "Бор-7",
    "Ан (Заречье)",
    "Ёлка",
]
TOWNS += ["Гай", "Дол", "Ель", "Жар", "Зов", "Другой"]
ADDRESSES = [
    f"{prefix} {town}, ул. Мира, д. 1"
    for prefix in ("г.", "к.", "п.", "д.", "с.", "ст.", "клх")
    for town in TOWNS
]
MALFORMED_ADDRESSES = [
    None,
    "",
    "г.",
    "г. ",
    "г.  , 1",
    "г. , г. Ан",
    "клх",
    "клх\xa0Ан, 1",
]
MALFORMED_ADDRESSES += [
    "к.Ан, д. 5 к. 3",
    "Г. Ан, 1",
    " г. Ан, 1",
    "г.\xa0Ан, 1",
    "г. Ан\xa0, 1",
]
MALFORMED_ADDRESSES += [
    "г. Ан\nд. 5",
    "г. Ан д. 5",
    'г. "Ан"\\, 1',
    "г. Ан",
    "гд Ан, 1",
]
MALFORMED_ADDRESSES += ["г.Ан, 1", "ст.  Ан  Бор ,", "п. -\u2003д", "г. Гаи\u0306, 1"]

MALFORMED_OWNER_LISTS = [
    None,
    "",
    "[]",
    " [ ] ",
    "[{}]",
    "null",
    "[null]",
    "[1]",
    '{"owner_id": 1}',
]
MALFORMED_OWNER_LISTS += [
    '[{"owner_id": 1, "share": ',
    '[{"owner_id": 1, "share": 1.0}] x',
    "[{'owner_id': 1, 'share': 1.0}]",
    '[{"owner_id": "1", "share": 0.5}, {"owner_id": 2, "share": 0.5}]',
    '[{"owner_id": 1.5, "share": 1}]',
    '[{"owner_id": 3, "share": "half"}]',
    '[{"owner_id": 4, "share": 1, "basis": {"owner_id": 5}}]',
    '[{"owner_id": 6, "share": 0.125}, {"owner_id": 6, "share": 0.02}, {"owner_id": 10}]',
]

DAYS = [None, date(2021, 7, 1), date(2021, 9, 30), date(2021, 10, 1), date(2023, 2, 28)]
DAYS += [date(2025, 12, 31), date(2026, 1, 1), date(2026, 6, 30)]
PRICES = [None, 0, 1, 5_000_000_000] + [
    1_000_000 + 1_237 * step**2 for step in range(30)
]


def write(folder: Path, seed: int = 0) -> None:
    """Generate all twelve tables and write them to ``folder``."""
    rng = random.Random(seed)
    tables = {
        **_generate_portal_tables(rng),
        **_generate_estate_tables(rng),
        **_generate_skills_tables(rng),
    }
    for name, records in tables.items():
        write_table(folder, name, records)


def write_empty_tables(folder: Path) -> None:
    """Write all twelve tables with no rows."""
    for name in SCHEMAS:
        write_table(folder, name, [])


def _random_records(rng: random.Random, size: int, **choices: Sequence) -> list[dict]:
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(size)
    ]


def _random_keyed_records(
    rng: random.Random, key: str, ids: Sequence, **choices: Sequence
) -> list[dict]:
    return [
        {key: id_, **record}
        for id_, record in zip(ids, _random_records(rng, len(ids), **choices))
    ]


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 8)


def _generate_portal_tables(rng: random.Random) -> dict[str, list[dict]]:
    counts = [None, -1, 0, 0, 1, 1, 2, 9]
    codes = [None, "1", "1", "2", "2", "3", "", "бюджет"]
    logs = _random_records(
        rng,
        900,
        courseid=[None, -3, 1, 2, 3, 4, LARGE_ID],
        userid=[None, -LARGE_ID, LARGE_ID, *range(30)],
        num_week=[None, -1, 0, 6, 7, 12, 14, 15, 20, 63, 64, 202_601],
        s_all=counts,
        s_all_avg=MEANS,
        s_course_viewed=[*counts, 2**31 - 1],
        s_course_viewed_avg=MEANS,
        s_q_attempt_viewed=counts,
        s_q_attempt_viewed_avg=MEANS,
        s_a_course_module_viewed=counts,
        s_a_submission_status_viewed=[None, None, 3],
        s_a_submission_status_viewed_avg=TEXTS,
        namer_level=GRADES * 2 + RARE_GRADES,
        name_vatt=[*TEXTS, "я" * 255, "я" * 256, "😀" * 255],
        depart=[None, 1, 2, 3, 4, 5, 99, LARGE_ID],
        name_osno=codes,
        name_formopril=TEXTS,
        leveled=codes,
        num_sem=[None, 1, 2],
        kurs=[None, 1, 2],
        date_vatt=[None, "23.06.2026"],
    )
    department_names = {
        1: "Аа",
        2: "Аа",
        3: "аа ",
        4: None,
        5: 'Б "в", г',
        6: "Нет",
        LARGE_ID: "Я",
    }
    return {
        "user_logs": _with_duplicates(rng, logs) + [{}, {}],
        "departments": [
            {"department_id": k, "department_name": v}
            for k, v in department_names.items()
        ],
    }


def _generate_estate_tables(rng: random.Random) -> dict[str, list[dict]]:
    owner_ids = [-7, *range(1, 150), LARGE_ID]
    property_ids = [-LARGE_ID, *range(1, 160), LARGE_ID]
    owner_fks = [None, 999, 1, 1, 1, *owner_ids]
    property_fks = [None, 999, *[1] * 60, *property_ids]
    shares = [None, 0, 0.25, 0.5, 0.5, 0.5, 1, 1.0, 1.5, 0.333, -0.1]
    owner_lists = [
        json.dumps(
            _random_records(rng, rng.randint(1, 3), owner_id=owner_fks, share=shares)
        )
        for _ in property_ids
    ]
    properties = _random_keyed_records(
        rng,
        "property_id",
        property_ids,
        address=ADDRESSES,
        property_type=[None, "Дом", "Дом", "Дом", "дом", "Дом ", "Квартира", ""],
        area=[None, 0.0, -1.0, 0.25, 52.0, 33.3, 47.15, 120.5, 1e7],
        rooms=[None, 1, 3],
        floor_no=[None, 1, 9],
        build_year=[None, 1950, 2020],
        cadastral_number=[
            None,
            "",
            "1:2:3:4",
            "1:2:3:4 ",
            *(f"0:0:0:{n}" for n in range(150)),
        ],
        owner_info=owner_lists,
    )
    for record, address in zip(properties[10:], MALFORMED_ADDRESSES):
        record["address"] = address
    for record, owner_info in zip(properties[40:], MALFORMED_OWNER_LISTS):
        record["owner_info"] = owner_info
    prices = _random_keyed_records(
        rng,
        "price_history_id",
        [*rng.sample(range(1000), 400), LARGE_ID],
        property_id=property_fks,
        change_date=DAYS,
        new_price=PRICES,
    )
    return {
        "estate_owners": _random_keyed_records(
            rng,
            "owner_id",
            owner_ids,
            full_name=TEXTS,
            passport_series=[None, 7, 1234],
            passport_number=[None, *range(60)],
            passport_issued_by=TEXTS,
            address=TEXTS + MALFORMED_ADDRESSES,
            phone=[None, "", "+7 000 000 0000"],
        ),
        "estate_properties": properties,
        "estate_transactions": _random_keyed_records(
            rng,
            "transaction_id",
            [*range(700), LARGE_ID],
            deal_date=DAYS,
            property_id=property_fks,
            seller_id=owner_fks[:120],
            buyer_id=owner_fks[:40] + [LARGE_ID],
            price=PRICES,
            notary=TEXTS,
        ),
        "price_history": _with_duplicates(rng, prices),
    }


def _generate_skills_tables(rng: random.Random) -> dict[str, list[dict]]:
    knowledge_ids = [*range(12), LARGE_ID]
    competency_ids = [*range(1, 9), -LARGE_ID]
    position_ids = [*range(1, 9), LARGE_ID]
    competency_knowledge = _random_records(
        rng,
        22,
        competency_id=[None, 99, *competency_ids[:4], *competency_ids[5:]],
        knowledge_id=[None, 99, *knowledge_ids],
    )
    position_competency = _random_records(
        rng,
        16,
        position_id=[None, 99, *position_ids[1:]],
        competency_id=[None, 99, *competency_ids],
    )
    employee_knowledge = _random_records(
        rng,
        500,
        employee_id=[None, -5, LARGE_ID, *range(40)],
        full_name=TEXTS,
        knowledge_id=[None, 99, *knowledge_ids],
    )
    employee_knowledge += [
        {"employee_id": 50, "full_name": "Аа"},
        {"employee_id": 51, "knowledge_id": 1},
    ]
    employee_knowledge += [
        {"employee_id": 52, "full_name": " ", "knowledge_id": id_}
        for id_ in knowledge_ids
    ]
    return {
        "knowledge": _random_keyed_records(
            rng, "knowledge_id", knowledge_ids, knowledge_name=TEXTS
        ),
        "competencies": _random_keyed_records(
            rng, "competency_id", competency_ids, competency_name=TEXTS
        ),
        "job_positions": _random_keyed_records(
            rng, "position_id", position_ids, position_name=TEXTS[:8]
        ),
        "competency_knowledge": _with_duplicates(rng, competency_knowledge),
        "position_competency": _with_duplicates(rng, position_competency),
        "employee_knowledge": _with_duplicates(rng, employee_knowledge),
    }
