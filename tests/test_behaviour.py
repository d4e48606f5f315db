"""Behaviour reports compared with SQL results."""

from __future__ import annotations

import pytest

from conftest import check_against_sql, data_root
from rivulet.plans import behaviour

CASES = [
    (behaviour.player_retention, behaviour.PLAYER_RETENTION_SQL),
    (behaviour.shop_sessions, behaviour.SHOP_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(job(spark, data_dir), data_dir, sql)
