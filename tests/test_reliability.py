from math import log

import pytest

from forecourt.feed.reliability import submission_reliability
from tests.building import update, week


def test_compares_first_submission_with_latest_update(spark, sources):
    doubled = [
        update(1, 0, "100"),
        update(2, 1, "999"),
        update(3, 73, "200"),
        update(3, 73, "200"),
    ]
    reverted = [
        update(4 + i, 500 * i, price, date=week(1))
        for i, price in enumerate(["5", "6", "5.0"])
    ]
    withdrawn = [
        update(7, 0, "5", date=week(2)),
        update(8, 0, "5", date=week(2), withdrawn=True),
    ]
    ignored = [
        update(9, 0, "5", date=week(3), withdrawn=True),
        update(10, 0, "5", date=None),
    ]
    source_dir = sources(price_updates=doubled + reverted + withdrawn + ignored)
    (metrics,) = submission_reliability(spark, source_dir).collect()
    assert (
        metrics.submitted,
        metrics.revised,
        metrics.retracted,
        metrics.longest_wait_days,
    ) == (3, 1, 1, 3)
    assert metrics.bias == metrics.mean_revision == pytest.approx(log(2))
