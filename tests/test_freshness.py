from datetime import datetime

from twinseek.jobs.freshness import stale_vectors


def test_latest_vector_against_latest_change(spark):
    day = lambda d, s=0, us=0: datetime(2026, 8, d, 0, 0, s, us)
    served = spark.createDataFrame([(1, 2, day(5)), (2, 2, day(3)), (3, 4, day(5)), (4, 6, day(5)), (5, 8, day(5))],
                                   "vector_id bigint, question_id bigint, written_at timestamp")
    changes = spark.createDataFrame(
        [(1, 2, "upsert", day(4)), (3, 4, "delete", day(5, 2, 900000)), (2, 4, "upsert", day(4)), (3, 4, "delete", day(5, 2, 900000)),
         (4, 8, "upsert", day(5)), (5, 10, "upsert", day(9))],
        "change_id bigint, question_id bigint, op string, edited_at timestamp").selectExpr(
        "*", "'t' title", "'b' body", "'x' tags")
    got = {r.id: (r.changed_at, r.stale, r.lag_seconds) for r in stale_vectors(served, changes).collect()}
    assert got == {2: (day(4), False, 0), 4: (day(5, 2, 900000), True, 2), 6: (None, False, 0), 8: (day(5), False, 0)}
