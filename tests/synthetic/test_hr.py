"""Tests for the synthetic HR dataset."""

from datetime import date

import pytest

from martwright.synthetic import hr
from tests.synthetic.expectations import (
    assert_history,
    assert_uniform,
    assert_weights,
    to_day_numbers,
)

TODAY = date(2026, 7, 1)
COMPANY_SIZE = hr.CompanySize(employees=6000, departments=25, positions=45)


@pytest.fixture(scope="module")
def company(spark):
    return {
        name: df.toPandas()
        for name, df in hr.generate(spark, COMPANY_SIZE, 42, TODAY).items()
    }


def test_names_stay_unique_when_word_lists_are_exhausted(company):
    departments = company["departments"]
    positions = company["positions"]
    assert departments.department_name.is_unique and positions.position_name.is_unique
    assert departments.department_name.str.endswith(" отдел").all()
    assert_uniform(positions.min_salary, 30_000, 60_000)
    assert_uniform(positions.max_salary - positions.min_salary, 20_000, 80_000)


def test_employees_match_expected_distributions(company):
    employees = company["employees"]
    assert sorted(employees.employee_id) == list(range(1, COMPANY_SIZE.employees + 1))
    assert employees.notna().all(axis=None) and (employees != "").all(axis=None)
    birth_ordinals = to_day_numbers(employees.birth_date)
    assert_uniform(
        birth_ordinals, date(1955, 7, 2).toordinal(), date(2008, 7, 1).toordinal()
    )
    assert_uniform(
        to_day_numbers(employees.hire_date), birth_ordinals + 6570, TODAY.toordinal()
    )
    assert_uniform(employees.salary, 40_000, 150_000)
    assert_uniform(employees.department_id, 1, COMPANY_SIZE.departments)
    assert_uniform(employees.position_id, 1, COMPANY_SIZE.positions)
    assert_weights(employees.status, {"active": 0.9, "terminated": 0.1})
    assert_weights(employees.gender, {"М": 0.5, "Ж": 0.5})
    assert (
        employees.patronymic.str.endswith("овна") == (employees.gender == "Ж")
    ).all()
    assert abs(employees.salary.corr(employees.position_id)) < 5 / len(employees) ** 0.5


def test_salary_history_starts_at_hire_never_decreases_and_ends_at_current_salary(
    spark,
):
    history = hr.salary_history(
        hr.employees(spark, COMPANY_SIZE, 42, TODAY), 42, TODAY
    ).toPandas()
    groups = assert_history(history, "employee_id", "history_id")
    assert_weights(groups.size(), {1: 0.2, 2: 0.3, 3: 0.3, 4: 0.1, 5: 0.1})
    assert (groups.change_date.first() == groups.hire_date.first()).all()
    assert (groups.new_salary.last() == groups.salary.last()).all()
    assert groups.change_date.is_monotonic_increasing.all()
    assert groups.new_salary.is_monotonic_increasing.all()
    all_but_last = groups.head(-1)
    all_but_first = groups.tail(-1)
    assert_uniform(all_but_last.new_salary, 30_000, all_but_last.salary)
    assert_uniform(
        to_day_numbers(all_but_first.change_date),
        to_day_numbers(all_but_first.hire_date),
        TODAY.toordinal(),
    )
