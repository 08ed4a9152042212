"""Line-level record steps against plain SQL over the same export lines.

Blank-line removal, the running record width and the routing of archive
members each have a SQL statement beside their code; DuckDB runs it over the
Parquet tables and the Spark result must hold exactly the same rows.
"""

from __future__ import annotations

import pytest

from oracle import compare
from transitlake.jobs import records


@pytest.mark.parametrize("name", sorted(records.RECORDS_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_record_step_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    assert compare(getattr(records, name)(spark, sf_dir), sf_dir, records.RECORDS_SQL[name]) == []
