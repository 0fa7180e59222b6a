"""Test that batch jobs write all their outputs and rerun idempotently after an interruption."""

import re
import uuid
from datetime import datetime

import pytest

from barlake import cli
from barlake.plans import datalake_refresh
from barlake.plans.dashboard import run_dashboard
from barlake.plans.datalake import run_datalake, run_sql
from barlake.sources.csv_files import scan_csv
from barlake.sources.folders import move_parts
from barlake.sources.scratch import new_scratch_path
from barlake.sources.tables import table_path
from tests.compare import collect_sorted_rows
from tests.made_up import make_df, trading_day

# Synthetic CSV files for the four feeds.
FEED_FILES = {
    "logs": """log_id,user_id,event,status,timestamp
1,7,sign_in,ok,2026-03-29 02:10:00
2,7,sign_out,"two
lines",2026-03-29 02:59:59
3,,sign_in,denied,yesterday
""",
    "network": """log_id,src_ip,dst_ip,port,bytes_sent,bytes_received,status
1,10.0.0.1,10.0.0.9,443,5,-1,accepted
2,10.0.0.1,10.0.0.9,70000,-5,0,refused
3,10.0.0.2,10.0.0.9,,5,0,dropped
""",
    "clients": """client_id,Usr-Ag,country
7,41,"Norland, East"
""",
    "transactions": """tX_ID,amount,pmntMode,date
1,10.10,Wire,03/02/2026 10:00:00
2,0.20,Wire,never
3,-4.00,Wire,04/02/2026 10:00:00
""",
}


def read_output_datasets(spark, output):
    dataset_dirs = {part.parent for part in output.rglob("*.parquet")}
    return {
        str(path.relative_to(output)): spark.read.parquet(str(path))
        for path in dataset_dirs
    }


def simulate_interrupted_write(dataset_dir):
    """Remove the _SUCCESS marker and add a corrupt part file, as an interrupted write might."""
    (dataset_dir / "_SUCCESS").unlink()
    (dataset_dir / "part-99999.parquet").write_text("cut off for this test")


def stage_feed_files(base_dir, **overrides):
    for feed, text in (FEED_FILES | overrides).items():
        (base_dir / "in" / feed).mkdir(parents=True)
        (base_dir / "in" / feed / "delivery.csv").write_text(text)
    return base_dir / "in", base_dir / "out", f"test_{uuid.uuid4().hex}"


def rejected_lines(spark, output):
    rejected_df = scan_csv(spark, f"{output}/quarantine/rejected_lines")
    return sorted(row.raw_line for row in rejected_df.collect())


def test_datalake_from_csv_to_kpis(spark, tmp_path):
    source, output, namespace = stage_feed_files(tmp_path)
    expected = [
        ("kpi_paiements", 1, "Wire", 2, 10.3),
        ("kpi_top_ip", 1, "10.0.0.1", 1, None),
        ("kpi_top_ports", 1, "443", 1, None),
        ("kpi_top_users", 1, "7", 2, None),
        ("kpi_top_users", 2, None, 1, None),
        ("kpi_trafic_heure", 1, None, 1, None),
        ("kpi_trafic_heure", 2, "2026-03-29 02", 2, None),
    ]
    assert (
        collect_sorted_rows(run_datalake(spark, str(source), str(output), namespace))
        == expected
    )
    simulate_interrupted_write(output / "tables" / "logs")
    assert (
        collect_sorted_rows(run_datalake(spark, str(source), str(output), namespace))
        == expected
    )

    reports = read_output_datasets(spark, output / "reports")
    assert set(reports) == {"profile", "value_ranges", "categories", "audit", "files"}
    assert ("network_logs", 3, 1, 1, 1, 0, 1, 1, 0) in collect_sorted_rows(
        reports["audit"]
    )
    archives = {
        path.parent.name: path.read_text() for path in output.glob("quarantine/*/*.csv")
    }
    assert archives["archive_ports"] == archives["archive_bytes"]
    assert archives["archive_montants"].startswith(
        "transaction_id,amount,payment_mode,tx_time\n3,"
    )
    assert collect_sorted_rows(spark.table(f"{namespace}.vue_top_ip")) == [
        ("10.0.0.1", 1)
    ]

    def query_other_namespace(query):
        return collect_sorted_rows(
            run_sql(spark, str(output), query, f"{namespace}_again")
        )

    assert query_other_namespace("SELECT max(tx_time) FROM transactions") == [
        (datetime(2026, 2, 3, 10),)
    ]
    assert query_other_namespace(
        "SELECT user_age, nb_connexions FROM vue_top_users JOIN client ON client_id = user_id"
    ) == [(41, 2)]


def test_every_line_of_a_dirty_file_is_loaded_or_quarantined_and_counted(
    spark, tmp_path, capsys
):
    # Lines corrupted on purpose for this test.
    bad_logs = [
        '2,7,sign_in,"unclosed,2026-03-01 10:00:00',
        '3,7,sign_in,ok,"unclosed',
        "4,7,few",
    ]
    bad_payments = [
        "4,12,50,Wire,03/02/2026 10:00:00",
        '5,"12,50",Wire,',
        "6,twelve,Wire,",
    ]
    header, body = FEED_FILES["logs"].split("\n", 1)
    valid_logs = [f"{n},8,sign_in,ok,2026-03-01 10:00:00" for n in range(994)]
    source, output, namespace = stage_feed_files(
        tmp_path,
        logs="\n".join([header, *bad_logs, *valid_logs, body]),
        transactions=FEED_FILES["transactions"] + "\n".join(bad_payments),
    )
    cli.main(
        [
            "datalake",
            f"--source={source}",
            f"--output={output}",
            f"--namespace={namespace}",
        ],
        spark,
    )
    printed_rows = re.findall(
        r"kpi_top_users\| +(\d)\| +(\w+)\| *(\d+)", capsys.readouterr().out
    )
    assert printed_rows == [("1", "8", "994"), ("2", "7", "2"), ("3", "NULL", "1")]
    assert rejected_lines(spark, output) == sorted(bad_logs + bad_payments)
    file_rows = collect_sorted_rows(
        read_output_datasets(spark, output / "reports")["files"]
    )
    report = {row[0].split("/")[-2]: row[1:] for row in file_rows}
    assert report == {
        "logs": (1000, 3, 997, 0, 0),
        "network": (3, 0, 1, 1, 1),
        "clients": (1, 0, 1, 0, 0),
        "transactions": (6, 3, 2, 1, 0),
    }
    assert collect_sorted_rows(spark.table(f"{namespace}.kpi_paiements")) == [
        (1, "Wire", 2, 10.3)
    ]
    assert ("two\nlines",) in collect_sorted_rows(
        spark.table(f"{namespace}.logs").select("status")
    )


def test_deliveries_are_appended_exactly_once_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    source, output, namespace = stage_feed_files(tmp_path)
    run_datalake(spark, str(source), str(output), namespace, buckets=3)
    feed_by_file = {
        "a": "logs",
        "same content": "logs",
        "b": "transactions",
        "c": "network",
    }
    contents = {
        feed: text.replace("two\n", "two ") + '9,"open'
        for feed, text in FEED_FILES.items()
    }
    rows = [(name, feed, None, contents[feed]) for name, feed in feed_by_file.items()]
    rows += [("d", "other", None, "h\nx"), ("e", "logs", None, "")]
    files_df = make_df(spark, "csv_files", rows)

    def inject_failure(spark, staging_path, target=None):
        if target:
            move_parts(spark, f"{staging_path}/tables/logs", f"{target}/tables/logs")
        if staging_path.endswith("/0"):
            raise OSError("stopped for the test")

    for step in ("create_marker", "move_parts"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(datalake_refresh, step, inject_failure)
            datalake_refresh.append_deliveries(files_df, str(output), namespace)
    kpis = collect_sorted_rows(
        datalake_refresh.append_deliveries(
            files_df, str(output), f"{namespace}_restarted"
        )
    )
    assert {
        ("kpi_top_users", 1, "7", 6, None),
        ("kpi_paiements", 1, "Wire", 4, 20.6),
    } < set(kpis)
    report = collect_sorted_rows(spark.read.parquet(f"{output}/reports/files"))
    assert [row for row in report if "/" not in row[0]] == [
        *(("a", 4, 1, 3, 0, 0), ("b", 4, 1, 2, 1, 0), ("c", 4, 1, 1, 1, 1)),
        *(("d", 1, 1, 0, 0, 0), ("e", 0, 0, 0, 0, 0), ("same content", 4, 1, 3, 0, 0)),
    ]
    assert rejected_lines(spark, output) == ['9,"open'] * 4 + ["x"]
    assert scan_csv(spark, f"{output}/quarantine/archive_montants").count() == 2
    user_logs_df = spark.sql(
        f"SELECT * FROM {namespace}_restarted.logs WHERE user_id = 7"
    )
    assert user_logs_df.count() == 6


def test_dashboard_overwrites_all_datasets(spark, awkward_dir, empty_dir, tmp_path):
    run_dashboard(spark, awkward_dir, str(tmp_path))
    datasets = read_output_datasets(spark, tmp_path)
    assert len(datasets) == 11
    assert not any(df.isEmpty() for df in datasets.values())
    assert run_dashboard(spark, empty_dir, str(tmp_path)).filter("nb > 0").isEmpty()
    assert read_output_datasets(spark, tmp_path)["kpi_top_users"].isEmpty()


def test_cli_passes_symbols_and_dates(spark, awkward_dir, tmp_path, capsys):
    args = ["signal-report", "--source", table_path(awkward_dir, "price_bars")]
    args += ["--output", str(tmp_path), "--symbols", "FLAT"]
    cli.main(
        [*args, "--start", str(trading_day(10)), "--end", str(trading_day(50))], spark
    )
    assert "FLAT" in capsys.readouterr().out
    assert read_output_datasets(spark, tmp_path)["indicators"].count() == 40


def test_cli_runs_backtests_and_passes_shards_to_streaming_job(
    spark, awkward_dir, tmp_path
):
    bars_path, updates_path = (
        table_path(awkward_dir, name) for name in ("price_bars", "bar_updates")
    )
    cli.main(["backtests", f"--source={bars_path}", f"--output={tmp_path}"], spark)
    assert set(read_output_datasets(spark, tmp_path)) == {
        "advice",
        "cross_trades",
        "purchase_plans",
    }
    path_args = f"--source={updates_path}", f"--output={tmp_path}"
    cli.main(["stream-latest-bar", *path_args, "--shards=1"], spark)
    assert [shard_dir.name for shard_dir in tmp_path.rglob("key_shard=*")] == [
        "key_shard=0"
    ]


def test_cli_rejects_missing_output_path(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream-latest-bar", "--source", "updates"])
    assert "--output" in capsys.readouterr().err


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "test")
