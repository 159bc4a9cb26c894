"""Test that CLI commands pass their options to the correct jobs."""

import shlex
from unittest.mock import create_autospec

import pytest

from skyledger import cli
from tests.builders import add_input_file, record
from tests.comparison import rows

FEED_URLS = "--mag-url m --plasma-url p --magnetometers-url g --protons-url f"
SEVEN_PASS_SETTINGS = cli.NetworkSettings(max_passes=7, validation_share=0)


@pytest.mark.parametrize(
    ("command", "owner", "job", "argument"),
    [
        (
            "collect-neo --landing L --first-page 1000 --data {data}",
            cli.neo,
            "collect_daily",
            range(1000, 2000),
        ),
        (
            "collect-neo --landing L --backfill --data {data}",
            cli.neo,
            "collect_backfill",
            "L",
        ),
        (
            "collect-news --landing L --hours 3 --data {data}",
            cli.news,
            "collect_recent",
            3,
        ),
        (
            "collect-news --landing L --backfill --data {data}",
            cli.news,
            "collect_backfill",
            "L",
        ),
        (
            "collect-weather --landing L --data {data}",
            cli.weather,
            "collect_snapshots",
            "L",
        ),
        (
            "fetch-neo --landing L --url U --connections 2",
            cli.live,
            "collect_asteroids",
            cli.WebService(connections=2),
        ),
        (
            "fetch-news --landing L --url U --run-at 2025-01-01T12:00",
            cli.live,
            "collect_news",
            "U",
        ),
        (
            f"fetch-weather --landing L --stations 1 2 {FEED_URLS}",
            cli.live,
            "collect_weather",
            "L",
        ),
        ("import news --warehouse W --data {data}", cli, "load_items", "W"),
        ("import weather --warehouse W --data {data}", cli, "load_snapshots", "W"),
        ("import-dump {data} --warehouse W", cli, "import_neo_dumps", "W"),
        (
            "import-news-dump P --warehouse W --data {data}",
            cli,
            "import_news_dumps",
            "P",
        ),
        (
            "load neo --warehouse W --raw-files R --data {data}",
            cli.star_loads,
            "load_neo_documents",
            "R",
        ),
        (
            "load-landed --landing L --warehouse W --data {data}",
            cli.landed,
            "load_landed",
            "L",
        ),
        ("repair-news --folder F --data {data}", cli.repair, "repair_warehouse", "F"),
        (
            "load neo --warehouse W --data {data}",
            cli.star_loads,
            "load_neo_documents",
            "W",
        ),
        (
            "load news --warehouse W --data {data}",
            cli.star_loads,
            "load_news_documents",
            "W",
        ),
        (
            "load weather --warehouse W --data {data}",
            cli.star_loads,
            "load_weather_documents",
            "W",
        ),
        ("news-changes --warehouse W --since 3", cli.Star, "changes", 3),
        ("export news --warehouse W --as-of 0", cli.Star, "view", 0),
        ("triage --warehouse W", cli, "triage_faults", "W"),
        (
            "recover-neo --warehouse W",
            cli.recovery,
            "recover_records",
            cli.IMPORT_RULES,
        ),
        (
            "recover-neo --warehouse W --scheduled",
            cli.recovery,
            "recover_records",
            cli.SCHEDULED_RULES,
        ),
        (
            "recover-news --warehouse W --data {data}",
            cli.recovery,
            "recover_items",
            "W",
        ),
        ("refresh --warehouse W --data {data}", cli.refresh, "refresh", "W"),
        ("append-news --folder F --data {data}", cli, "append_facts", "F"),
        (
            "stream radiation-alerts --folder F --data {data}",
            cli.weather_streams,
            "radiation_alerts",
            "F",
        ),
        (
            "stream sentiment --folder F --data {data}",
            cli.news_streams,
            "sentiment_windows",
            "F",
        ),
        (
            "stream hazard-changes --folder F --data {data}",
            cli.neo_streams,
            "hazard_changes",
            "F",
        ),
        (
            "train-threat --model M --passes 7 --data {data}",
            cli.model,
            "train",
            SEVEN_PASS_SETTINGS,
        ),
        ("score-threat --model M --data {data}", cli.model, "label_records", "M"),
        (
            "stream-threat --model M --folder F --data {data}",
            cli.neo_streams,
            "score_documents",
            "M",
        ),
    ],
)
@pytest.mark.usefixtures("spark")
def test_command_dispatches_to_job(
    sample_dir, monkeypatch, command, owner, job, argument
):
    mock_job = create_autospec(getattr(owner, job))
    monkeypatch.setattr(owner, job, mock_job)
    cli.main(shlex.split(command.format(data=sample_dir)))
    assert argument in mock_job.call_args.args


def test_import_verify_publish_and_report_end_to_end(spark, tmp_path, capsys):
    add_input_file(tmp_path, "neo_records", [record(1)])
    for name in (*cli.RESPONSE_LOGS, "sentiment_lexicon"):
        add_input_file(tmp_path, name, [])
    properties_file = tmp_path / "connection.properties"
    properties_file.write_text("create=true\n")
    url = f"jdbc:derby:memory:{tmp_path.name}"
    for command in (
        f"import neo --data {tmp_path} --warehouse {tmp_path}/stars",
        f"collect-and-load --data {tmp_path} --landing {tmp_path}/landing --warehouse {tmp_path}/stars",
        f"reconcile --data {tmp_path} --raw-files {tmp_path}/raw --warehouse {tmp_path}/stars",
        f"superseded-snapshots --landing {tmp_path}/landing",
        f"journal neo --warehouse {tmp_path}/stars --output {tmp_path}/journal",
        f"export neo --warehouse {tmp_path}/stars --output {tmp_path}/exported",
        f"compact neo --warehouse {tmp_path}/stars",
        f"verify neo --warehouse {tmp_path}/stars",
        f"publish neo --warehouse {tmp_path}/stars --jdbc-url {url} --properties {properties_file} --connections 1",
        f"merge-catalogue --data {tmp_path} --folder {tmp_path}/current",
        f"positions --data {tmp_path} --at 2025-01-01T00:00 --output {tmp_path}/located",
        f"query neo_positions --data {tmp_path} --output {tmp_path}/queried",
    ):
        cli.main(shlex.split(command))
    assert "fact_asteroid" in capsys.readouterr().out
    assert (
        spark.read.jdbc(url, "fact_asteroid").count()
        == spark.read.parquet(f"{tmp_path}/exported").count()
        == 2
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/journal").select("load_no", "facts")
    ) == [(0, 2)]
    assert rows(spark.read.parquet(f"{tmp_path}/located")) == rows(
        spark.read.parquet(f"{tmp_path}/queried")
    )


def test_forecast_accepts_window_model_size_epochs_and_horizon(
    spark, sample_dir, tmp_path
):
    options = "--window 4 --units 2 --layers 1 --epochs 2 --horizon 3"
    cli.main(
        shlex.split(
            f"forecast --data {sample_dir} --model {tmp_path}/models --output {tmp_path}/steps {options}"
        )
    )
    assert rows(spark.read.parquet(f"{tmp_path}/steps").select("step").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert cli.forecasting.load_models(spark, f"{tmp_path}/models").first()[
        "shape"
    ] == [3, 2, 1]
