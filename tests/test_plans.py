"""Plan checks: every job stays in the JVM and never pairs rows without a key.

A Python UDF would move every row through a Python worker; a Cartesian
product or nested-loop join grows with the product of its inputs.
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests import test_bank, test_diner, test_mart, test_pizza, test_retail

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")

JOBS = {f"{module.__name__.rsplit('_', 1)[-1]}.{name}": case[0]
        for module in (test_bank, test_diner, test_mart, test_pizza, test_retail)
        for name, case in module.CASES.items()}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_cartesian_steps(spark, root, name):
    plan = _plan(JOBS[name](spark, os.path.join(root, "sf0.001")))
    assert not [step for step in FORBIDDEN if step in plan], plan
