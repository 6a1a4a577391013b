"""Every report with a plain-SQL statement agrees with it on two table sets.

``sf0.01`` is a regular snapshot; ``odd`` carries nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from kabuledger.jobs import catalog

CASES = sorted(catalog.CHECKED_SQL)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, name, root_name):
    from table_sets import data_dir

    root = str(data_dir() / root_name)
    job = catalog.JOBS[name]
    sql = catalog.CHECKED_SQL[name]
    assert_same(job(spark, root), duck(root), sql, f"{name}@{root_name}")
