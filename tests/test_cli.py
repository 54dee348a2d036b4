"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from accesslens import session
from accesslens.cli import main
from accesslens.session import settings
from tests.support import line, rows


@pytest.fixture
def run(spark):
    """Yield a CLI runner. On teardown, restore the session config that commands set."""
    with settings(spark, {key: spark.conf.get(key) for key in session.DEFAULTS}):
        yield lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(
        "\n".join([line()] * 3 + [line("/a=1,(2)", 404), "noise"])
    )
    return tmp_path / "logs"


@pytest.mark.parametrize(
    "command",
    [
        "",
        "publish logs raw",
        "analyse raw rawLogs results analyzedData state",
        "analyse raw rawLogs results analyzedData state 0",
        "consume results",
        "live logs store",
        "report store --metric Unknown",
        "run top_hosts",
        "run no_such_job data",
    ],
)
def test_missing_or_invalid_arguments_exit_with_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("report {data}/mistyped", "no store"),
        ("consume {data}/mistyped {data}/store", "no topics"),
        ("watch first-seen {data}/raw_records.parquet {data}/watch", "needs --history"),
        ("run client_sessions {data} --max-pause 0", "must be positive"),
        ("run top_hosts {data} --save {data}", "already exists"),
    ],
)
def test_user_errors_exit_with_message(run, empty_dir, command, message):
    with pytest.raises(SystemExit, match=message):
        run(*[arg.format(data=empty_dir) for arg in command.split()])


def test_pipeline_stages_end_to_end(spark, run, logs, tmp_path):
    raw = tmp_path / "raw"
    results = tmp_path / "results"
    store = tmp_path / "store"
    run("publish", logs, raw, "rawLogs")
    run("analyse", raw, "RAWLOGS", results, "site", tmp_path / "state", 300, "--drain")
    run("consume", results, store)
    run(
        "report",
        store,
        "--view",
        "pies",
        "--metric",
        "ResCodesAll",
        "--save",
        tmp_path / "pies",
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/pies"), "topic", "metric_key", "pct"
    ) == [
        ("site", "200", 75.0),
        ("site", "404", 25.0),
    ]
    run("export", store, tmp_path / "export")
    run(
        "run",
        "store_consistency_check",
        tmp_path / "export",
        "--save",
        tmp_path / "lost",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/lost")) == []
    documents = spark.read.parquet(f"{tmp_path}/export/stored_documents.parquet")
    assert (
        dict(rows(documents, "unique_key", "key_val"))["site_Resources"]
        == "{/=3, /a=1,(2)=1}"
    )
    run("watch", "deduplicated", raw, tmp_path / "watch")
    run("show", "deduplicated", tmp_path / "watch", "--save", tmp_path / "shown")
    assert rows(spark.read.parquet(f"{tmp_path}/shown")) == [(200, 3, 0), (404, 1, 0)]


def test_report_prints_metrics_from_live_store(run, logs, tmp_path, capsys):
    run("live", logs, tmp_path / "store", 300, "--drain")
    run("report", tmp_path / "store", "--metric", "ResourcesErrors")
    assert (
        "|analyzedData|ResourcesErrors|/a=1,(2)|1|1|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_runs_job_with_options_on_imported_logs(spark, run, logs, tmp_path):
    run("import", logs, tmp_path / "data")
    run("run", "top_resources", tmp_path / "data", "--k", 1, "--save", tmp_path / "top")
    assert rows(spark.read.parquet(f"{tmp_path}/top")) == [("/", 3, 1)]
