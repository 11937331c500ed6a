"""Tests that streaming output matches batch output regardless of input file splits or restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from scorecast.plans.ingest import CleanDumps
from scorecast.queries import streams
from scorecast.schema import DUMP_LINE_SCHEMA, POST_SCHEMA
from scorecast.sources.tables import stream_table
from scorecast.streaming import jobs
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from tests.sample_data import SCHEMAS, odd_tables


class Inbox:
    """Streaming source directory that receives a table as three files, each spanning the whole month."""

    def __init__(self, spark, source_dir, table_name: str):
        self.spark = spark
        self.folder = source_dir
        self.table = table_name
        source_dir.mkdir()

    def deliver(self, part: int) -> None:
        arrow_table = pa.Table.from_pylist(
            odd_tables()[self.table][part::3], SCHEMAS[self.table]
        )
        pq.write_table(arrow_table, self.folder / f"{part}.parquet")

    def stream(self):
        schema = DUMP_LINE_SCHEMA if self.table == "dump_lines" else POST_SCHEMA
        return stream_table(self.spark, str(self.folder), schema, files_per_batch=1)


def test_expired_windows_are_evicted_from_state_but_remain_in_sink(spark, tmp_path):
    source = Inbox(spark, tmp_path / "inbox", "posts_test")
    output_dir = str(tmp_path / "output")
    for part, hours in enumerate([[1, 2, 99], [100], [1, 99]]):
        posts = [
            {"id": "a", "created_utc": 3600 * hour, "subreddit": "news", "score": part}
            for hour in hours
        ]
        pq.write_table(
            pa.Table.from_pylist(posts, SCHEMAS["posts_test"]),
            source.folder / f"{part}.parquet",
        )
        job = jobs.maintain_hourly_scores(
            source.stream(), output_dir, close_after="2 days"
        )
        output_df = job.finish()
    hourly_df = output_df.selectExpr(
        "unix_seconds(hour_start) DIV 3600 AS hour", "post_count", "mean_score"
    )
    assert_same_rows(hourly_df, [(1, 1, 0.0), (2, 1, 0.0), (99, 2, 1.0), (100, 1, 1.0)])
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_clean_dumps_output_and_quarantine_are_idempotent_on_replay(
    spark, odd_dir, tmp_path
):
    source = Inbox(spark, tmp_path / "inbox", "dump_lines")
    output_dir = tmp_path / "output"
    for part in range(3):
        source.deliver(part)
        output_df = jobs.clean_dumps(source.stream(), str(output_dir)).finish()
        # Simulate a job failure before Spark commits the micro-batch to the checkpoint.
        for commit_file in (output_dir / "_checkpoint" / "commits").glob(f"*{part}*"):
            commit_file.unlink()
    assert_same_rows(output_df, run_sql(streams.STREAM_CLEAN_DUMPS_SQL, odd_dir)[1])
    non_blank_rows = [row for row in odd_tables()["dump_lines"] if row["line"].strip()]
    malformed_rows = [
        row for row in non_blank_rows if not brute_force.parse_line(row["line"])
    ]
    assert_same_rows(
        CleanDumps(spark, str(output_dir)).quarantine,
        [row.values() for row in malformed_rows],
    )
