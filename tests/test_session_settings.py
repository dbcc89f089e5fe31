"""Reports give the same rows whatever the session's time zone or ANSI mode."""

import pytest

from receivables import jobs
from tests.edge import multiset

QUERIES = ["overdue_invoices", "collected_on_time", "unstaffed_services", "overdue_history_weekly", "date_parsing"]


@pytest.mark.parametrize(
    "key, value",
    [("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires"), ("spark.sql.session.timeZone", "Pacific/Kiritimati"), ("spark.sql.ansi.enabled", "false")],
)
def test_results_do_not_depend_on_session_settings(spark, data_dir, key, value):
    folder = f"{data_dir}/sf0.001"
    baseline = {name: multiset(getattr(jobs, name)(spark, folder)) for name in QUERIES}
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        for name in QUERIES:
            assert multiset(getattr(jobs, name)(spark, folder)) == baseline[name], name
    finally:
        spark.conf.set(key, before)
