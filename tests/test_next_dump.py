"""Changes between the dumps and models of two days, on rows made up for these tests."""
from rowforge.plans.model_refresh import keep_ids


def test_ids_are_kept_by_one_join(spark):
    earlier = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (4, "c", None)], "id long, name string, kind string")
    later = spark.createDataFrame([(1, "0", None), (2, "a", None), (3, "a", "x"), (4, "b", "x")], "id long, name string, kind string")
    kept = {tuple(r) for r in keep_ids(earlier, later, "id").collect()}
    assert kept == {(1, "a", None, True), (2, "b", "x", True), (4, "c", None, False), (5, "0", None, True), (6, "a", "x", True)}
