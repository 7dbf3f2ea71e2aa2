"""Each job with oracle SQL beside it returns exactly what the SQL returns."""

import pytest

from datapaths import data_dir
from compare import duck, rows_of_duck, rows_of_spark
from ledgerwise import jobs
from ledgerwise.plans.oracles import load_oracles

ORACLES = load_oracles()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle_sql(spark, name, scale):
    path = data_dir(scale)
    job = getattr(jobs, "load_bank_report" if name == "load_bank" else name)
    got = rows_of_spark(job(spark, path))
    want = rows_of_duck(duck(path), ORACLES[name])
    assert len(got) == len(want)
    assert got == want
