"""The network and ledger questions against plain SQL over the same tables.

Each question has a SQL statement beside its code that states what it returns;
DuckDB runs the statement over the Parquet tables and the Spark result must
hold exactly the same rows (as a multiset).
"""

from __future__ import annotations

import pytest

from oracle import compare
from transitlake.jobs import ledger, network

NETWORK = network.network_sql()
#: Questions answered by a batch job in the ledger module (the stream job is checked on its own).
LEDGER = sorted(n for n in ledger.LEDGER_SQL if hasattr(ledger, n))


@pytest.mark.parametrize("name", sorted(NETWORK))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_network_question_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    assert compare(getattr(network, name)(spark, sf_dir), sf_dir, NETWORK[name]) == []


@pytest.mark.parametrize("name", LEDGER)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ledger_question_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    assert compare(getattr(ledger, name)(spark, sf_dir), sf_dir, ledger.LEDGER_SQL[name]) == []
