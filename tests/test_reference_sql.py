"""Metric, odds, player and planning jobs against their reference SQL."""

import pytest

from courtside.plans import  modeling, modeling_sql, odds
from tests.oracle import duck


def test_leakage_earlier_only_matches_sql(spark, sf01):
    out = {r.variant: r for r in modeling.leakage_check(spark, sf01).collect()}
    sql = modeling_sql.LEAKAGE_EARLIER_ONLY_SQL
    row = duck(sf01).execute(sql).fetchall()[0]
    assert out["earlier_only"].n == row[1]
    assert out["earlier_only"].roc_auc == pytest.approx(row[2], abs=1e-9)
    assert out["including_current"].roc_auc > out["earlier_only"].roc_auc
