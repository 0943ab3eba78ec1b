"""The streams, restarted from their checkpoint with the last batch replayed, end with the
same tables as the batch jobs."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F
from rowforge.plans.ratings import base_ratings, upsert_current_ratings
from rowforge.sources.dumps import read_table, staged
from rowforge.streaming import csv_loads
from rowforge.streaming import ratings as S


def _replay_last_batch(checkpoint: str) -> None:
    """Make a stream forget that its last batch was committed."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _in_waves(rows, arrival, start, tmp_path):
    """Land ``rows`` in two waves; the stream restarts for the second and replays its
    last batch."""
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    middle = rows.agg(F.percentile_approx(F.unix_micros(F.col(arrival).cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col(arrival).cast("timestamp")) <= middle
    for wave in (early, ~early):
        rows.filter(wave).repartition(3).write.mode("append").parquet(landing)
        start(landing, ckpt).awaitTermination()
        if wave is early:
            _replay_last_batch(ckpt)


def _counted(df):
    return Counter(map(tuple, df.collect()))


def test_restarted_upsert_equals_batch(spark, sf001, tmp_path):
    table = str(tmp_path / "table")
    S.seed_current(base_ratings(staged(spark, sf001, "title_ratings")), table)
    _in_waves(read_table(spark, sf001, "ratings_history"), "received_at",
              lambda landing, ckpt: S.start_ratings_upsert(S.read_deliveries(spark, landing, 2), table, ckpt), tmp_path)
    assert _counted(S.current_ratings(spark, table)) == _counted(upsert_current_ratings(spark, sf001))


def test_restarted_summary_equals_batch(spark, sf001, tmp_path):
    table, history = str(tmp_path / "table"), read_table(spark, sf001, "ratings_history")
    _in_waves(history, "received_at",
              lambda landing, ckpt: S.start_daily_summary(S.read_deliveries(spark, landing, 2), table, ckpt), tmp_path)
    assert _counted(S.daily_summary(spark, table)) == _counted(S.summarize_days(history))


def test_stored_ratings_take_later_deliveries(spark, tmp_path):
    folder, table = str(tmp_path), str(tmp_path / "table")

    def delivered(*rows):
        spark.createDataFrame(list(rows), S.HISTORY_SCHEMA).write.mode("overwrite").parquet(f"{folder}/ratings_history.parquet")
        return {tuple(r) for r in upsert_current_ratings(spark, folder, table).collect()}

    spark.createDataFrame([("tt0000001", "5.0", "10"), ("tt0000002", "6.0", "20")], "tconst string, averageRating string, numVotes string"
                          ).write.parquet(f"{folder}/title_ratings.parquet")
    first, second, third = (dt.date(2026, 1, day) for day in (1, 2, 3))
    arrival = dt.datetime(2026, 1, 5)
    assert delivered((second, arrival, "tt0000001", "5.5", "11")) == {(1, 5.5, 11, second), (2, 6.0, 20, None)}
    # An older delivery that comes late changes nothing, a new title is added.
    late, new = (first, arrival, "tt0000001", "5.1", "10"), (third, arrival, "tt0000003", "7.0", "1")
    want = {(1, 5.5, 11, second), (2, 6.0, 20, None), (3, 7.0, 1, third)}
    assert delivered(late, new) == want
    assert delivered(late, new) == want


def test_files_load_once_complete(spark, tmp_path):
    lines, manifest, table, ckpt = (str(tmp_path / n) for n in ("lines", "manifest", "table", "ckpt"))

    def arrive(new_lines, announced):
        spark.createDataFrame(new_lines, csv_loads.LINE_SCHEMA).write.mode("append").parquet(lines)
        spark.createDataFrame(announced, csv_loads.MANIFEST_SCHEMA).write.mode("append").parquet(manifest)
        streams = csv_loads.read_lines(spark, lines), csv_loads.read_manifest(spark, manifest)
        csv_loads.start_file_loads(*streams, table, ckpt).awaitTermination()
        return {(r.file_name, r.rows_loaded, r.rows_rejected) for r in csv_loads.loaded_files(spark, table).collect()}

    a = [("a.csv", 1, "Date,Open"), ("a.csv", 2, "2020-01-01,5"), ("a.csv", 3, "2020-01-02,6")]
    b = [("b.csv", 1, "Date,Open"), ("b.csv", 2, "2020-01-01,5")]
    # A line delivered twice doesn't stand in for one that is missing.
    assert arrive(a[:2] + b, [("a.csv", 3), ("none.csv", 2)]) == set()
    assert arrive(a[:2], []) == set()
    assert arrive(a[2:], [("a.csv", 3)]) == {("a.csv", 2, 0)}
    assert arrive([], [("b.csv", 2), ("a.csv", 3)]) == {("a.csv", 2, 0), ("b.csv", 1, 0)}
    stored = spark.read.parquet(f"{table}/tables").where("table_name in ('A', 'B')")
    assert {(r.table_name, r.Open) for r in stored.collect()} == {("A", 5), ("A", 6), ("B", 5)}
