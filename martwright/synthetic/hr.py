"""Synthetic HR data: departments, positions, employees and salary history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import years_before
from martwright.functions.draws import RandomSampler
from martwright.functions.sql_text import literal
from martwright.synthetic import text
from martwright.synthetic.tables import (
    explode_child_records,
    id_range,
    with_generated_columns,
)

DEPARTMENT_KINDS = (
    "Плановый",
    "Правовой",
    "Сметный",
    "Кадровый",
    "Транспортный",
    "Складской",
    "Проектный",
    "Учебный",
    "Сервисный",
    "Архивный",
)
JOB_TITLES = (
    "Аналитик",
    "Архивариус",
    "Бухгалтер",
    "Геодезист",
    "Диспетчер",
    "Инженер",
    "Кладовщик",
    "Конструктор",
    "Лаборант",
    "Логист",
    "Метролог",
    "Наладчик",
    "Оператор",
    "Переводчик",
    "Программист",
    "Ревизор",
    "Сметчик",
    "Технолог",
    "Экономист",
    "Юрист",
)

YOUNGEST, OLDEST = 18, 70
MIN_HIRING_AGE_DAYS = 6_570
MIN_SALARY = 30_000
STATUS_WEIGHTS = {"active": 0.9, "terminated": 0.1}
RAISE_COUNT_WEIGHTS = {0: 0.2, 1: 0.3, 2: 0.3, 3: 0.1, 4: 0.1}


@dataclass(frozen=True)
class CompanySize:
    """Number of rows to generate per table."""

    employees: int
    departments: int = 10
    positions: int = 20


def generate(
    spark: SparkSession, size: CompanySize, seed: int, today: date
) -> dict[str, DataFrame]:
    """Generate the four related HR tables, keyed by table name."""
    employees_df = employees(spark, size, seed, today)
    history_df = salary_history(employees_df, seed, today, numbered=True)
    return {
        "departments": departments(spark, size.departments, seed),
        "positions": positions(spark, size.positions, seed),
        "employees": employees_df,
        "salary_history": history_df.drop("record_no", "hire_date", "salary"),
    }


def departments(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate departments, each with a unique name and a location."""
    return with_generated_columns(
        id_range(spark, "department_id", count),
        department_name=f"{_unique_name('department_id', DEPARTMENT_KINDS)} || ' отдел'",
        department_location=text.settlement(
            RandomSampler(seed, "department", "department_id")
        ),
    )


def positions(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate positions, each with a unique name and a salary range."""
    sampler = RandomSampler(seed, "position", "position_id")
    return with_generated_columns(
        id_range(spark, "position_id", count),
        position_name=_unique_name("position_id", JOB_TITLES),
        min_salary=sampler.integer("minimum", MIN_SALARY, 60_000),
        max_salary=f"min_salary + {sampler.integer('range', 20_000, 80_000)}",
    )


def employees(
    spark: SparkSession, size: CompanySize, seed: int, today: date
) -> DataFrame:
    """Generate working-age employees. Salary is sampled independently of position."""
    if size.employees and not (size.departments and size.positions):
        raise ValueError("employees need at least one department and one position")
    sampler = RandomSampler(seed, "employee", "employee_id")
    min_birth_date = years_before(today, OLDEST + 1) + timedelta(days=1)
    return with_generated_columns(
        id_range(spark, "employee_id", size.employees),
        last_name=text.last_name(sampler),
        first_name=text.first_name(sampler),
        patronymic=text.patronymic(sampler),
        birth_date=sampler.day("birth", min_birth_date, years_before(today, YOUNGEST)),
        gender=f"if({text.is_female(sampler)}, 'Ж', 'М')",
        address=text.address(sampler),
        phone=text.phone(sampler),
        email=text.email(sampler),
        hire_date=sampler.day(
            "hiring", f"date_add(birth_date, {MIN_HIRING_AGE_DAYS})", today
        ),
        status=sampler.weighted("status", STATUS_WEIGHTS),
        department_id=sampler.integer("department", 1, size.departments),
        position_id=sampler.integer("position", 1, size.positions),
        salary=sampler.integer("salary", 40_000, 150_000),
    )


def salary_history(
    employees_df: DataFrame, seed: int, today: date, numbered: bool = False
) -> DataFrame:
    """Generate 1-5 salary records per employee, from ``hire_date`` up to the current ``salary``."""
    sampler = RandomSampler(seed, "salary history", "employee_id")
    max_raises = max(RAISE_COUNT_WEIGHTS)
    raises = f"slice(sequence(1, {max_raises}), 1, {sampler.weighted('raises', RAISE_COUNT_WEIGHTS)})"
    change_date = sampler.each("n").day("day", "hire_date", today)
    amount = sampler.each("n").integer(
        "amount", f"least({MIN_SALARY}, salary)", "salary"
    )
    records = f"""zip_with(
        array_prepend(sort_array(transform({raises}, n -> {change_date})), hire_date),
        array_append(sort_array(transform({raises}, n -> {amount})), bigint(salary)),
        (day, amount) -> struct(day AS change_date, amount AS new_salary))"""
    salaries_df = employees_df.selectExpr("employee_id", "hire_date", "salary")
    return explode_child_records(
        salaries_df, "employee_id", records, max_raises + 1, "history_id", numbered
    )


def _unique_name(key: str, base_names: Sequence[str]) -> str:
    """Return SQL that cycles through ``base_names``, prefixing an ordinal after the first cycle."""
    base_name = f"elt(int(({key} - 1) % {len(base_names)} + 1), {', '.join(map(literal, base_names))})"
    ordinal = f"(({key} - 1) DIV {len(base_names)} + 1) || '-й '"
    return f"concat(if({key} > {len(base_names)}, {ordinal}, ''), {base_name})"
