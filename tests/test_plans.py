"""Compare each plan with its SQL definition on generated, edge-case and empty inputs."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from civitide.plans import all_plans
from civitide.plans.definitions import get_definition, has_definition
from tests import awkward
from tests.support import (
    assert_same_rows,
    physical_plan,
    records,
    run_duckdb_query,
    write_raw_layer,
)

PLANS = all_plans()


@pytest.fixture(scope="session")
def layers(data_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "generated": data_dir,
        "odd": odd_dir,
        "awkward": write_raw_layer(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": write_raw_layer(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def plan_results(request, spark, layers) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected cases, run concurrently because small jobs mostly wait."""

    def run_plan(name: str, layer: str) -> list[dict]:
        plan_kwargs = {"namespace": layer} if name == "warehouse_publish" else {}
        result_df = PLANS[name](spark, layers[layer], **plan_kwargs)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        return records(result_df)

    selected_tests = [
        item for item in request.session.items if "plan_results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["layer"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("layer", ["generated", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if has_definition(name)])
def test_plan_matches_sql_definition(plan_results, layers, name, layer):
    if not Path(layers[layer]).is_dir():
        pytest.skip(f"There are no {layer} tables.")
    expected = run_duckdb_query(layers[layer], get_definition(name))
    assert expected or layer == "empty"
    assert_same_rows(plan_results[name, layer].result(), expected)


@pytest.mark.parametrize("layer", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in PLANS if not has_definition(name)])
def test_plan_without_sql_definition_handles_edge_cases(plan_results, name, layer):
    rows = plan_results[name, layer].result()
    assert layer == "awkward" or rows == []
