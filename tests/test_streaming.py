"""Tests for streaming jobs across micro-batches with out-of-order data, restarts and failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path
from queue import Queue
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from primaledger import catalog
from primaledger.crosscheck import get_sql_statement
from primaledger.plans.jobs.publisher import publish
from primaledger.sources.tables import read_ledger
from primaledger.sources.topics import FolderTopic
from primaledger.streaming import (
    batch_log,
    board,
    dead_letters,
    hourly,
    ingest,
    latest,
    policy_lookup,
    replays,
    reports,
    sliding,
)
from primaledger.streaming.batch_reports import (
    combined_reports,
    report_batches,
    read_saved_reports,
)
from tests import plain
from tests.comparison import assert_same_rows, rows_of, run_sql


class FolderTopicProducer:
    """Publish the edge-case messages to a folder topic in three shuffled batches."""

    def __init__(self, spark, data_dir: Path, folder: Path):
        self.messages = pq.read_table(data_dir / "income_messages.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(self.messages)), len(self.messages)
        )
        self.waves = [
            self.messages.take(shuffled_indices[start::3]) for start in range(3)
        ]
        self.folder = folder
        (folder / "topic").mkdir()
        self.output = str(folder / "output")
        self.topic = FolderTopic(str(folder / "topic"))
        self.arguments = (spark, self.topic, self.output, str(folder / "progress"))

    def send(self, messages) -> None:
        staging_path = self.folder / "draft"
        pq.write_table(messages, staging_path)
        staging_path.rename(
            self.folder / "topic" / f"{len(os.listdir(self.folder / 'topic'))}.parquet"
        )

    def forget_that_batch_finished(self, batch_id: int) -> None:
        """Delete the batch's checkpoint commit to simulate a crash just after writing output."""
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "progress" / "commits" / filename).unlink()

    def run_with_interruptions(self, job) -> None:
        for batch_id, batch in enumerate(self.waves):
            self.send(batch)
            job(*self.arguments)
            if batch_id == 1:
                self.forget_that_batch_finished(batch_id)
        job(*self.arguments)

    def positions(self) -> list[tuple]:
        return plain.values(
            self.messages.select(["topic_partition", "log_offset"]).to_pylist()
        )


@pytest.fixture
def feed(spark, awkward_dir, tmp_path) -> FolderTopicProducer:
    return FolderTopicProducer(spark, awkward_dir, tmp_path)


def make_hourly_job(report: reports.Report) -> tuple:
    return partial(hourly.report_hourly, report=report), partial(
        hourly.read_hourly, report=report
    )


JOBS = {
    "stream_batch_reports": (partial(report_batches, show_rows=0), combined_reports),
    "stream_payment_counts": make_hourly_job(reports.PAYMENT_COUNTS),
    "stream_advisor_activity": make_hourly_job(reports.ADVISOR_ACTIVITY),
    "stream_insurer_amounts": make_hourly_job(reports.INSURER_AMOUNTS),
    "stream_amount_stats": make_hourly_job(reports.AMOUNT_STATS),
    "stream_top_clients": (board.keep_client_board, board.read_board),
    "stream_sliding_amounts": (sliding.slide_amounts, sliding.read_windows),
    "stream_dead_letters": (
        dead_letters.divert_dead_letters,
        dead_letters.read_dead_letters,
    ),
    "stream_dedupe_replays": (replays.drop_replays, replays.read_distinct_records),
    "stream_upsert_latest": (latest.upsert_latest, latest.read_latest),
    "stream_enrich_to_partitions": (
        ingest.ingest_messages,
        ingest.read_ingested_messages,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restarts_do_not_change_the_result(spark, awkward_dir, feed, name):
    job, read_result = JOBS[name]
    feed.run_with_interruptions(job)
    columns, expected = run_sql(get_sql_statement(catalog.queries()[name]), awkward_dir)
    assert_same_rows(read_result(spark, feed.output).select(columns), expected)


def test_every_message_is_accepted_or_dead_lettered(spark, feed):
    feed.run_with_interruptions(dead_letters.divert_dead_letters)
    accepted_df, rejected_df = (
        spark.read.parquet(f"{feed.output}/{name}").select(
            "topic_partition", "log_offset"
        )
        for name in ("accepted", "dead_letters")
    )
    assert_same_rows(accepted_df.union(rejected_df), feed.positions())


def test_every_message_is_counted_in_windows_or_recorded_as_excluded(spark, feed):
    feed.run_with_interruptions(
        partial(sliding.slide_amounts, windows=sliding.SlidingWindowConfig(30, 10, 1))
    )
    windowed_count = sliding.read_windows(spark, feed.output).agg(F.sum("n")).first()[0]
    grouped_by_reason = spark.read.parquet(f"{feed.output}/set_aside").groupBy("reason")
    excluded_counts = dict(grouped_by_reason.count().collect())
    assert set(excluded_counts) == {"late", "untimed"}
    assert windowed_count / 3 + sum(excluded_counts.values()) == len(feed.messages)


@pytest.mark.parametrize("reserve", [0, 1000])
def test_refund_promotes_lower_ranked_client_to_leaderboard(spark, feed, reserve):
    def publish_and_rank(*amounts: tuple[str, str]) -> list[tuple]:
        publish(spark.createDataFrame(amounts, ["client", "amount"]), feed.topic)
        board.keep_client_board(*feed.arguments, size=2, reserve=reserve)
        return rows_of(board.read_board(spark, feed.output))

    assert publish_and_rank(("A", "30"), ("B", "20"), ("C", "10")) == [
        (1, "A", 30.0),
        (2, "B", 20.0),
    ]
    assert publish_and_rank(("A", "-25")) == [(1, "B", 20.0), (2, "C", 10.0)]


@pytest.mark.parametrize("name", ["stream_top_clients", "stream_upsert_latest"])
def test_small_batch_does_not_read_or_rewrite_large_table(spark, feed, name):
    def publish_and_run(ids: range, amount_expr: str) -> None:
        df = spark.range(ids.start, ids.stop).selectExpr(
            "string(id)", "md5(string(id))", amount_expr
        )
        publish(df.toDF("income_id", "client", "amount"), feed.topic)
        job(*feed.arguments)

    job, read_result = JOBS[name]
    publish_and_run(range(30_000), "string(id)")
    snapshot = {
        file: file.read_bytes()
        for file in Path(feed.output).rglob("batch_id=*/*.parquet")
    }
    # Temporarily corrupt the large table's files so the small batch fails if it reads any of them.
    for file in snapshot:
        file.write_bytes(b"damaged on purpose")
    publish_and_run(range(1), "'99999'")
    for file, content in snapshot.items():
        file.write_bytes(content)

    new_files = set(Path(feed.output).rglob("batch_id=*/*.parquet")) - set(snapshot)
    assert (
        0
        < sum(file.stat().st_size for file in new_files)
        < sum(map(len, snapshot.values())) / 100
    )
    [updated_row] = (
        read_result(spark, feed.output).filter("client = md5('0')").collect()
    )
    assert 99_999.0 in tuple(updated_row)


def test_batch_reporting_runs_at_most_12_spark_jobs(spark, feed):
    def collect_job_ids(_entry) -> None:
        [query] = spark.streams.active
        job_ids.extend(
            spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
        )

    job_ids = []
    feed.send(feed.waves[0])
    report_batches(*feed.arguments, after_batch=collect_job_ids)
    assert 0 < len(job_ids) <= 12


def test_policy_lookup_is_correct_across_restarts(spark, awkward_dir, feed):
    ledger_df = read_ledger(spark, str(awkward_dir))
    feed.run_with_interruptions(
        partial(policy_lookup.look_up_policies, ledger=ledger_df)
    )
    _, expected = run_sql(
        get_sql_statement(policy_lookup.stream_policy_lookup), awkward_dir
    )
    assert_same_rows(policy_lookup.read_lookup_results(spark, feed.output), expected)


def test_replays_are_deduplicated_by_parsed_value(spark, feed):
    for amounts in (["0", "1.50"], ["-0.0", "1.5", "2"]):
        publish(
            spark.createDataFrame([(amount,) for amount in amounts], ["amount"]),
            feed.topic,
        )
        replays.drop_replays(*feed.arguments)
    deduplicated_df = replays.read_distinct_records(spark, feed.output)
    assert_same_rows(deduplicated_df.select("amount"), [(0.0,), (1.5,), (2.0,)])


def test_rejects_reusing_output_dir_with_different_checkpoint(spark, feed):
    feed.send(feed.waves[0])
    latest.upsert_latest(*feed.arguments)
    with pytest.raises(ValueError, match="another progress folder"):
        latest.upsert_latest(
            spark, feed.topic, feed.output, str(feed.folder / "new progress")
        )


def test_rejects_windows_that_do_not_divide_a_day_evenly():
    with pytest.raises(ValueError):
        sliding.SlidingWindowConfig(length=70, slide=35)


def test_reports_are_per_batch_and_skip_empty_batches(spark, feed):
    for batch in (feed.waves[0], feed.messages.slice(0, 0), feed.waves[1].slice(0, 50)):
        feed.send(batch)
        report_batches(*feed.arguments, reports=[reports.ADVISOR_ACTIVITY])
    log_df = batch_log.read(spark, feed.output).select("batch_id", "n", "status")
    assert_same_rows(
        log_df, [(0, 200, "reported"), (1, 0, "empty"), (2, 50, "reported")]
    )
    reports_df = read_saved_reports(spark, feed.output, reports.ADVISOR_ACTIVITY)
    assert_same_rows(reports_df.groupBy("batch_id").sum("n"), [(0, 200), (2, 50)])
    assert not Path(feed.output, "advisor", "batch_id=1").exists()


REPORTS_WITH_FAILURE = [
    reports.ADVISOR_ACTIVITY,
    reports.SqlReport(
        "failing", "batch", "SELECT count(raise_error('made up')) AS n FROM batch"
    ),
]


def test_failed_batch_stops_job_and_is_retried_on_restart(spark, feed):
    feed.send(feed.waves[0])
    with pytest.raises(StreamingQueryException, match="made up"):
        report_batches(*feed.arguments, reports=REPORTS_WITH_FAILURE)
    assert read_saved_reports(spark, feed.output, reports.ADVISOR_ACTIVITY).isEmpty()
    report_batches(*feed.arguments, show_rows=0)
    assert rows_of(batch_log.read(spark, feed.output).select("batch_id", "n")) == [
        (0, 200)
    ]


def test_skipped_batch_is_logged_and_partial_output_is_ignored(spark, feed):
    feed.send(feed.waves[0])
    report_batches(*feed.arguments, reports=REPORTS_WITH_FAILURE, on_error="skip")
    feed.send(feed.waves[1])
    report_batches(*feed.arguments, show_rows=0)
    failed, reported = batch_log.read(spark, feed.output).orderBy("batch_id").collect()
    assert (failed.status, failed.n, reported.status) == ("failed", 200, "reported")
    assert "made up" in failed.error
    reports_df = read_saved_reports(spark, feed.output, reports.ADVISOR_ACTIVITY)
    assert rows_of(reports_df.groupBy("batch_id").sum("n")) == [(1, 200)]


def test_cancelled_batch_is_retried_rather_than_skipped(spark, feed):
    start_marker = feed.folder / "started"

    def block_task(_batches):
        start_marker.touch()
        time.sleep(60)
        yield from ()

    def blocking_aggregate(metrics_df, _keys):
        return metrics_df.mapInArrow(block_task, "n bigint")

    blocking_report = replace(
        reports.ADVISOR_ACTIVITY, add=blocking_aggregate, ranked_by=None
    )
    job = partial(report_batches, *feed.arguments, on_error="skip", show_rows=0)
    feed.send(feed.waves[0])
    with ThreadPoolExecutor() as pool:
        first_run = pool.submit(job, reports=[blocking_report])
        while not (start_marker.exists() or first_run.done()):
            time.sleep(0.1)
        # This is what PySpark does on Ctrl-C.
        spark.sparkContext.cancelAllJobs()
    assert "cancelled" in str(first_run.exception())
    job()
    assert rows_of(batch_log.read(spark, feed.output).select("n", "status")) == [
        (200, "reported")
    ]


def test_consumes_topic_until_stopped(spark, feed):
    stop_event, log_entries = Event(), Queue()
    consume = partial(
        report_batches,
        *feed.arguments,
        stop_event,
        reports=[],
        after_batch=log_entries.put,
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(consume)
        try:
            for batch in feed.waves:
                feed.send(batch)
                assert log_entries.get(timeout=60).n == len(batch)
        finally:
            stop_event.set()
    future.result()
    assert not spark.streams.active


def test_exports_are_ingested_once_regardless_of_file_age(spark, tmp_path):
    landing_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "output", "progress")
    )
    landing_dir.mkdir()
    run_ingest = partial(
        ingest.ingest_exports,
        spark,
        str(landing_dir),
        str(output_dir),
        str(checkpoint_dir),
    )
    (landing_dir / "new.csv").write_text("header\n1,15/01/2024\n")
    run_ingest()
    (landing_dir / "new.csv").write_text("header\n1,15/01/2024\nedited after loading\n")
    (landing_dir / "old.csv").write_text("header\n2,15/05/2019\n3\n")
    os.utime(landing_dir / "old.csv", (1e9, 1e9))
    run_ingest()
    run_ingest()
    expected = [("new.csv", 1, 1, None), ("old.csv", 2, 1, None)]
    assert_same_rows(ingest.totals_by_export(spark, str(output_dir)), expected)
