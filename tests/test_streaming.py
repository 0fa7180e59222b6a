"""Check that streaming jobs match batch results regardless of batching, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from barlake.queries import streams
from barlake.sources.tables import table_path
from barlake.streaming.ingest import CsvIngest, LandedCsvIngest, NetworkValidation
from barlake.streaming.kpis import HourlyTraffic, PaymentSummary, TopSources
from barlake.streaming.quotes import CrossAlerts, IndicatorState, LatestBar, SeriesJob
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.interrupts import list_other_shard_files, stop_before_commit, unreadable
from tests.made_up import build_edge_case_tables, make_bar_rows, random_walk, write_rows

EXPECTED_SQL_BY_JOB = {
    CsvIngest: streams.STREAM_CSV_INGEST_SQL,
    NetworkValidation: streams.STREAM_NETWORK_VALIDATION_SQL,
    HourlyTraffic: streams.STREAM_HOURLY_TRAFFIC_SQL,
    PaymentSummary: streams.STREAM_PAYMENT_SUMMARY_SQL,
    TopSources: streams.STREAM_TOP_SOURCES_SQL,
    LatestBar: streams.STREAM_LATEST_BAR_SQL,
    CrossAlerts: streams.STREAM_CROSS_ALERTS_SQL,
    IndicatorState: streams.STREAM_INDICATOR_STATE_SQL,
}


class StreamingJobHarness:
    """Run a streaming job against a landing directory, using a new job instance for each run."""

    def __init__(self, spark, kind, folder):
        self.spark = spark
        self.kind = kind
        self.folder = folder
        self.output = folder / "output"
        self.source = table_path(str(folder), kind.INPUT)
        self.deliveries = 0

    def deliver(self, rows):
        self.deliveries += 1
        staged_file = Path(
            write_rows(f"{self.source}/_arriving", self.kind.INPUT, rows)
        )
        staged_file.rename(f"{self.source}/{self.deliveries}.parquet")
        return self

    def run(self):
        job = self.kind(self.spark, str(self.output))
        return job.catch_up(job.follow(self.source, files_per_batch=1))

    def forget_last_commit(self):
        """Simulate a crash after a batch is written but before its checkpoint commit."""
        for commits_dir in self.output.glob("checkpoints/*/commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def assert_current(self, result_df):
        assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[self.kind], str(self.folder))


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_job_handles_out_of_order_interrupted_and_replayed_batches(
    spark, tmp_path, kind
):
    rows = build_edge_case_tables()[kind.INPUT]
    harness = StreamingJobHarness(spark, kind, tmp_path)
    harness.assert_current(harness.deliver(rows[0::3]).run())
    harness.deliver(rows[1::3])
    if kind is not NetworkValidation:
        with stop_before_commit("state" if issubclass(kind, SeriesJob) else ""):
            harness.run()
    harness.run()
    harness.forget_last_commit()
    harness.assert_current(harness.deliver(rows[2::3]).run())


def test_backfill_retracts_invalidated_alerts(spark, tmp_path):
    bars = make_bar_rows("A", random_walk(600, seed=1))
    harness = StreamingJobHarness(spark, CrossAlerts, tmp_path)
    initial_alerts = set(
        collect_sorted_rows(harness.deliver(bars[:250] + bars[300:]).run())
    )
    result_df = harness.deliver(bars[250:300]).run()
    assert initial_alerts - set(collect_sorted_rows(result_df))
    harness.assert_current(result_df)


@pytest.mark.parametrize("kind", [CrossAlerts, IndicatorState])
def test_backfill_reads_only_affected_shard(spark, tmp_path, kind):
    late_bar, *bars = [
        bar
        for symbol in "ABCDEFGH"
        for bar in make_bar_rows(symbol, random_walk(320, 1))
    ]
    harness = StreamingJobHarness(spark, kind, tmp_path)
    harness.deliver(bars).run()
    with unreadable(list_other_shard_files(harness.output, "A")):
        result_df = harness.deliver([late_bar]).run()
    harness.assert_current(result_df)


@pytest.mark.parametrize("chosen", [False, True])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    on_heap_provider = session.conf.get(config_key)
    if chosen:
        session.conf.set(config_key, on_heap_provider)
    harness = StreamingJobHarness(session, HourlyTraffic, tmp_path)
    harness.deliver([(1, 7, "sign_in", "ok", "2026-03-01 10:00:00")]).run()
    offset_log = (
        harness.output / "checkpoints" / "traffic" / "offsets" / "0"
    ).read_text()
    assert ("RocksDBStateStoreProvider" in offset_log) != chosen
    assert session.conf.get(config_key) == on_heap_provider


def test_indicators_resume_from_state_during_warm_up(spark, tmp_path):
    bars = make_bar_rows("A", random_walk(60, seed=2))
    harness = StreamingJobHarness(spark, IndicatorState, tmp_path)
    for start, end in ((0, 1), (1, 25), (24, 30), (30, 60)):
        harness.assert_current(harness.deliver(bars[start:end]).run())


def test_top_sources_ranks_by_total_count_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, TopSources, tmp_path)
    for batch in range(3):
        sources = [f"burst {batch}.{n}" for n in range(12)] * 3 + ["steady"] * 2
        harness.deliver([(1, source, None, 80, 0, 0, None) for source in sources])
    top_source_df = harness.run().filter("kind = 'src_ip' AND place = 1")
    assert collect_sorted_rows(top_source_df) == [("src_ip", 1, "steady", 6)]


def test_running_job_processes_new_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, HourlyTraffic, tmp_path)
    row = (1, 7, "sign_in", "ok", "2026-03-01 10:00:00")
    job = HourlyTraffic(spark, str(harness.output))
    (query,) = job.start(
        job.follow(harness.deliver([row]).source), interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        harness.deliver([row, row])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [("2026-03-01 10", 3)]


def test_negative_amounts_are_quarantined_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, PaymentSummary, tmp_path)
    harness.deliver([(1, -5.0, "Wire", None), (2, 5.0, "Wire", None)]).run()
    harness.forget_last_commit()
    harness.run()
    quarantined_df = spark.read.parquet(str(harness.output / "archive_montants"))
    assert collect_sorted_rows(quarantined_df) == [(1, -5.0, "Wire", None)]


def test_files_are_ingested_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "clients").mkdir(parents=True)
    job = LandedCsvIngest(spark, str(tmp_path / "output"))
    for name in ("monday.csv", "resent.csv"):
        (landing_dir / "clients" / name).write_text(
            "client_id,Usr-Ag,country\n1,30,Norland\n2,old,\n"
        )
        ingest_log_df = job.catch_up(job.follow(str(landing_dir)))
    file_names = ["clients/monday.csv", "clients/resent.csv"]
    assert collect_sorted_rows(ingest_log_df) == [
        (name, "clients", 1, 1) for name in file_names
    ]
    assert collect_sorted_rows(job.table("clients")) == [
        (name, 1, 30, "Norland") for name in file_names
    ]
    assert job.table("quarantine").filter(F.col("line") == "2,old,").count() == 2


def test_csv_ingest_preserves_header_mapping_and_line_numbers_across_splits(
    spark, tmp_path
):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    records = [f"Norland,{n},30" for n in range(1, 3000)]
    lines = ["﻿country,client_id,Usr-Ag", *records, "", "x"]
    (landing_dir / "clients").mkdir(parents=True)
    (landing_dir / "clients" / "large.csv").write_text("\r\n".join(lines))
    job = LandedCsvIngest(session, str(tmp_path / "output"))
    job.catch_up(job.follow(str(landing_dir)))
    assert len(job.table("clients").inputFiles()) > 3
    stored_rows = collect_sorted_rows(job.table("clients").drop("file_name"))
    assert stored_rows == [(n, 30, "Norland") for n in range(1, 3000)]
    assert collect_sorted_rows(job.table("quarantine").select("line_no", "line")) == [
        (3000, "x")
    ]
