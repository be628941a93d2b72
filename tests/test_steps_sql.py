"""Single-step jobs against their reference SQL."""

import pytest

from courtside.plans import steps
from courtside.plans.steps_sql import REFERENCE_SQL
from tests.oracle import check_against_sql, duck

JOBS = {name: getattr(steps, "season_label_of" if name == "season_label" else name)
        for name in REFERENCE_SQL}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    sql = REFERENCE_SQL[name]
    cols = [d[0] for d in duck(data).execute(sql).description]
    check_against_sql(JOBS[name](spark, data), sql, data, cols=cols)
