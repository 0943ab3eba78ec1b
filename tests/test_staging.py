"""Staging verdicts and key reports on rows made up for these tests."""
from rowforge.sources.dumps import DUMPS, classify_dump


def test_rows_are_judged_by_their_keys(spark):
    spec = DUMPS["title_ratings"]
    rows = [("tt1", "5.0", "9"), ("tt2", "5.0", "9"), ("tt2", "5.0", "9"), ("tt3", "1.0", "9"), ("tt3", "1.0", "9"), ("tt3", "2.0", "9"),
            (None, "5.0", "9"), (None, "6.0", "9"), ("tt4", None, None), ("tt4", None, None)]
    found = classify_dump(spark.createDataFrame(rows, spec.schema), spec).collect()
    assert len(found) == 7
    assert {tuple(r) for r in found} == {
        ("tt1", "5.0", "9", None), ("tt2", "5.0", "9", None), ("tt4", None, None, None), ("tt3", "1.0", "9", "duplicate_key"),
        ("tt3", "2.0", "9", "duplicate_key"), (None, "5.0", "9", "null_key"), (None, "6.0", "9", "null_key")}
