"""Tests comparing the company-wide greedy training plan with a brute-force reference."""

from martwright.skills import queries, sql, training
from martwright.skills.base import SkillBase
from tests.skills import example
from tests.support import rows, run_sql


def brute_force_plan(data_dir, max_trainings):
    holdings, requirements = (
        [set(items) for _, items in run_sql(query, data_dir).fetchall()]
        for query in (sql.EMPLOYEE_KNOWLEDGE_SETS, sql.REQUIRED_KNOWLEDGE_SETS)
    )
    candidates = {item for item, _ in run_sql("FROM knowledge", data_dir).fetchall()}

    def compute_gain(item):
        relevant = [required for required in requirements if item in required]
        return sum(
            required - held == {item} for held in holdings for required in relevant
        )

    plan = []
    while candidates and len(plan) < max_trainings:
        item = min(candidates, key=lambda item: (-compute_gain(item), item))
        step = (
            len(plan) + 1,
            item,
            sum(item not in held for held in holdings),
            compute_gain(item),
        )
        holdings = [held | {item} for held in holdings]
        candidates.remove(item)
        plan.append(
            (
                *step,
                sum(required <= held for held in holdings for required in requirements),
            )
        )
    return plan


def test_greedy_plan_matches_brute_force(spark, data_dir):
    assert rows(queries.training_plan_greedy(spark, data_dir)) == brute_force_plan(
        data_dir, 10
    )


def test_plan_stops_when_knowledge_items_are_exhausted(spark, tmp_path):
    source = example.save_as_parquet(tmp_path)
    base = SkillBase.read(spark, source)
    plan = rows(
        training.build_greedy_plan(
            base.employees(), base.competency_needs(), base.knowledge, 12
        )
    )
    assert plan == brute_force_plan(source, 12)
    assert (len(plan), plan[-1][-1]) == (10, 7 * 8)
