"""Each job with reference SQL must return the same multiset of rows as DuckDB."""

import pytest

from ledgerlake.plans import jobs, reference_sql
from tests.compare import assert_same, duck

CHECKED = sorted(name.lower() for name in dir(reference_sql)
                 if name.isupper() and isinstance(getattr(reference_sql, name), str)
                 and hasattr(jobs, name.lower()))


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), getattr(reference_sql, name.upper()), f"{name}@{which}")
