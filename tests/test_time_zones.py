"""Wall-clock limits mean the same in every session time zone."""

import pytest

from fleetpulse import jobs


@pytest.mark.parametrize("job", ["count_scoped_boardings", "null_time_profile"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, job):
    found = []
    for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(str, getattr(jobs, job)(spark, f"{data_root}/sf0.001").collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2]
