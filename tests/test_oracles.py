"""Each job with a plain-SQL statement of its result must agree with it
exactly, on the sample tables and on the tables with odd rows."""

import oracle
import pytest

from starload.plans import jobs, statements

NAMES = statements.names()
# Jobs that must fail on the odd tables: one activity id there carries two
# different descriptions, and the activity dimension refuses to pick one.
FAIL_ON_ODD = {"dim_activity", "sales_by_activity"}


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sample_folder, odd_folder, name, which):
    folder = sample_folder if which == "sample" else odd_folder
    job = getattr(jobs, name)
    if which == "odd" and name in FAIL_ON_ODD:
        with pytest.raises(Exception, match="conflicting source rows"):
            job(spark, folder).collect()
        return
    got = [tuple(r) for r in job(spark, folder).collect()]
    expected = oracle.run_sql(folder, statements.standalone(name))
    extra, missing = oracle.diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
