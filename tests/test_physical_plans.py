"""Physical plan checks for performance problems that small inputs would not reveal."""

import re

import pytest

from martwright.defaults import SEED, TODAY
from martwright.estate import queries as estate
from martwright.portal import spells
from martwright.portal import queries as portal
from martwright.skills import queries as skills
from martwright.sources.tables import read_table
from martwright.synthetic import hr, market, registry
from tests.support import executed_plan

FORBIDDEN_PLAN_PATTERN = (
    r"Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin|\bpercentile\("
)


def get_scanned_columns(plan):
    """Return the column names read by each Parquet scan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def get_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle."""
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


@pytest.mark.parametrize(
    "query",
    [
        portal.course_peak_week_by_funding,
        portal.mart_grade_reconciliation,
        estate.district_price_boxplot,
        estate.deal_vs_listed_price,
        estate.audit_deal_parties,
        estate.owner_portfolios,
        skills.competency_gaps,
        skills.nearest_position_plan,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partitions(
    spark, awkward_dir, query
):
    plan = executed_plan(query(spark, awkward_dir))
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan)
    assert not re.search(r"Exchange SinglePartition|Coalesce 1\b", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = executed_plan(estate.quarterly_price_trend(spark, awkward_dir))
    assert get_scanned_columns(plan) == [
        {"deal_date", "property_id", "price"},
        {"property_id", "property_type", "area"},
    ]
    assert "GreaterThan(area,0.0)" in plan and "IsNotNull(deal_date)" in plan


def test_inference_scans_and_shuffles_employee_data_once(spark, awkward_dir):
    plan = executed_plan(skills.employee_profiles(spark, awkward_dir))
    assert sum("employee_id" in columns for columns in get_scanned_columns(plan)) == 1
    assert get_shuffle_keys(plan).count("employee_id") == 1


def test_row_level_jobs_and_generators_never_shuffle(spark, awkward_dir):
    size = market.MarketSize(5, 5, 5)
    dfs = [
        estate.owner_list_encodings(spark, awkward_dir),
        portal.audit_log_column_rules(spark, awkward_dir),
        *hr.generate(spark, hr.CompanySize(5), SEED, TODAY).values(),
        *market.generate(spark, size, SEED, TODAY).values(),
        *registry.generate(spark, size, SEED, TODAY).values(),
    ]
    assert not any("Exchange" in executed_plan(df) for df in dfs)
