"""Test operator execution: physical plans without Python UDFs, and recovery from executor loss."""

from unittest import mock

import pytest

from tests.llm.corpora import collect_multiset
from tests.support import simulate_executor_loss, get_physical_plan
from tickertide.llm import decontamination, exact_dedup, queries, simhash
from tickertide.sources.storage import materialize


@pytest.mark.parametrize(
    "module, query",
    [
        (exact_dedup, queries.exact_duplicates),
        (decontamination, queries.benchmark_leaks),
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, tiny, module, query):
    with mock.patch.object(module, "materialize", wraps=materialize) as materialize_spy:
        result = query(spark, tiny)
    for df in [result, *(call.args[0] for call in materialize_spy.call_args_list)]:
        plan = get_physical_plan(df)
        assert not any(
            keyword in plan
            for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )


def test_executor_loss_after_each_step_does_not_change_result(spark, tiny):
    def materialize_with_executor_loss(df, label):
        materialized = materialize(df, label)
        simulate_executor_loss(spark)
        return materialized

    with mock.patch.object(simhash, "materialize", materialize_with_executor_loss):
        result_after_loss = queries.near_duplicates(spark, tiny)
    assert collect_multiset(result_after_loss) == collect_multiset(
        queries.near_duplicates(spark, tiny)
    )
