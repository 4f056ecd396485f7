import re

import pytest

from eventmart.sources import files
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def checked_plans(request, monkeypatch):
    """Assert that intermediate table plans have no cross joins, and no Python operators in ``JVM_ONLY`` modules."""
    plans, write_parquet = [], files.write_parquet

    def capture_plan_and_write(df, *args, **metrics):
        plans.append(physical_plan(df))
        return write_parquet(df, *args, **metrics)

    monkeypatch.setattr(files, "write_parquet", capture_plan_and_write)
    yield
    forbidden_operators = "Cartesian|NestedLoop" + "|Python|Pandas|InArrow" * getattr(
        request.module, "JVM_ONLY", False
    )
    assert (
        re.findall(
            rf"^\(\d+\) \w*(?:{forbidden_operators})", "\n".join(plans), re.MULTILINE
        )
        == []
    )
