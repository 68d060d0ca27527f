"""Jobs agree with independently written SQL over the sample tables."""

import pytest

from gondola.plans import jobs
from tests.compare import duck, rows_of_duck, rows_of_spark

SQL = jobs.reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    base = data_dir / folder
    df = getattr(jobs, name)(spark, str(base))
    con = duck(base)
    # The SQL states every column of the job, or a subset (for example one
    # without the Unicode name key, which DuckDB cannot build).
    columns = [c for c in df.columns if c in con.sql(SQL[name]).columns]
    assert len(columns) >= len(con.sql(SQL[name]).columns)
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, SQL[name], columns)
    assert len(got) == len(want)
    assert got == want
