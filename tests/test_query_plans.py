"""Test that physical plans retain the optimisations needed for large tables."""

import re

import pytest
from regimewatch.plans import history, panel, updates


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_shuffle_bytes(final_plan: str) -> float:
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", final_plan
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (history.yearly_crisis_trend, "EqualTo(country,Velmora)", "bond_dev"),
        (updates.panel_as_of, "In(indicator_name", "row_id"),
        (panel.benchmark_spreads, "IsNotNull(obs_date)", "cds_change"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of, job, pushed, unread
):
    plan = plan_of(job(spark, tiny_dir))
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert unread not in " ".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "job",
    [
        history.worst_risk_by_year,
    ],
)
def test_plan_has_no_cross_join(spark, tiny_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(job(spark, tiny_dir))
    )
