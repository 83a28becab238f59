"""End-to-end CLI tests using a few days of synthetic data for one site."""

import json

import pytest

from sunledger import cli
from sunledger.sources import inputs, tables
from sunledger.sources.warehouse import Warehouse
from sunledger.sources.web import Response, HttpClient
from tests.rows import (
    DEFAULT_LOCATION,
    answer,
    assert_rows_equal,
    at,
    batch,
    calls,
    make_df,
    make_power_feed,
    collect_tuples,
)


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner for the test warehouse. DataFrame options are written to Parquet and passed as paths."""

    def run_command(command, *flags, **options):
        arguments = [
            command,
            "--warehouse",
            warehouse.root,
            "--namespace-suffix",
            warehouse.namespace_suffix,
            *flags,
        ]
        for name, df in options.items():
            path = tmp_path / f"{name}-{len(list(tmp_path.iterdir()))}"
            df.coalesce(1).write.parquet(str(path))
            arguments += [f"--{name}", str(path)]
        return cli.main(arguments)

    return run_command


@pytest.fixture
def feeds(spark):
    noon_hours = [12 + 24 * day for day in range(5)]
    return {
        "sites": make_df(
            spark,
            inputs.SITES.schema,
            [(1, "only", *DEFAULT_LOCATION, None, None, None)],
        ),
        "telemetry": make_power_feed(
            spark,
            *(
                (day, noon, 4000.0 * (day + 1), noon + 1)
                for day, noon in enumerate(noon_hours[:4])
            ),
        ),
        "payloads": calls(
            spark,
            (1, 0, answer(noon_hours, shortwave_radiation=[100, 200, 300, 400, 900])),
        ),
    }


def test_smoke_test_writes_only_prefixed_tables(spark, warehouse, run, feeds):
    assert run("smoke-test", **feeds) == cli.EXIT_OK
    assert warehouse.stored_tables() == []
    assert (
        Warehouse(spark, warehouse.root, "smoke_test_")
        .read(tables.PRODUCTION_FORECAST)
        .count()
        == 5
    )


def test_pipeline_steps_run_individually(warehouse, run, feeds, capsys):
    assert run("ingest-weather", payloads=feeds["payloads"]) == cli.EXIT_OK
    assert run("ingest-telemetry", telemetry=feeds["telemetry"]) == cli.EXIT_OK
    assert run("build", "--select", "fct_typo") == cli.EXIT_BAD_SETTINGS
    assert run("build", "--lookback-hours", "48") == cli.EXIT_OK
    assert run("check") == cli.EXIT_OK
    assert (
        run("write-forecasts", "--history-days", "1", sites=feeds["sites"])
        == cli.EXIT_OK
    )
    assert run("compact") == run("publish") == cli.EXIT_OK
    assert run("list-superseded", "--keep", "1") == cli.EXIT_OK
    assert "check_report/load-1-" in capsys.readouterr().out
    assert_rows_equal(
        warehouse.read(tables.PRODUCTION_FORECAST).select("forecast_kwh"),
        [(None,), (1.0,), (2.0,), (3.0,), (4.0,)],
    )


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("stream-weather", ["payloads"]),
        ("stream-gold", ["readings"]),
        ("stream-fetch-health", ["payloads"]),
        ("stream-telemetry", ["telemetry"]),
        ("stream-join", ["telemetry", "payloads", "sites"]),
        ("stream-alerts", ["telemetry"]),
        ("stream-sessions", ["telemetry"]),
        ("stream-feed-health", ["telemetry"]),
    ],
)
def test_stream_terminates_on_empty_input(warehouse, run, tmp_path, command, options):
    assert run(command, *(f"--{name}={tmp_path}" for name in options)) == cli.EXIT_OK
    assert warehouse.stored_tables() == []


def test_ingests_fetched_responses(spark, warehouse, run, feeds, tmp_path, monkeypatch):
    weather_payload = answer([0], cloud_cover=[35])
    telemetry_payload = json.dumps(
        {"series": {"pv_power_w": [[at(12).timestamp(), 2000]]}}
    )

    def stub_get(client, request, attempt):
        return Response(200, telemetry_payload if client.token else weather_payload)

    def run_fetch(command, landing_dir, *extra_args):
        # The URL and token are dummy test values.
        common_args = [
            f"--sites={tmp_path}/sites",
            "--url=https://service.invalid",
            "--cycle=first",
        ]
        return cli.main(
            [command, *common_args, f"--landing={tmp_path}/{landing_dir}", *extra_args]
        )

    monkeypatch.setattr(
        cli, "HttpClient", type("StandIn", (HttpClient,), {"get": stub_get})
    )
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    feeds["sites"].write.parquet(f"{tmp_path}/sites")
    make_df(
        spark, inputs.DEVICES.schema, [(10, 1, "solar_charger", 500.0)]
    ).write.parquet(f"{tmp_path}/devices")
    plant_args = (
        "fetch-telemetry",
        "plant",
        f"--devices={tmp_path}/devices",
        "--days=1",
        "--as-of=2026-05-24",
    )

    assert run_fetch(*plant_args) == cli.EXIT_BAD_SETTINGS
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up")
    assert (
        run_fetch(*plant_args) == run_fetch("fetch-weather", "weather") == cli.EXIT_OK
    )
    assert run("ingest-telemetry", f"--answers={tmp_path}/plant") == cli.EXIT_OK
    assert run("stream-weather", f"--payloads={tmp_path}/weather") == cli.EXIT_OK
    input_args = [
        f"--sites={tmp_path}/sites",
        f"--answers={tmp_path}/plant",
        f"--payloads={tmp_path}/weather",
    ]
    assert run("run-flow", *input_args) == cli.EXIT_OK
    warehouse_args = [
        f"--warehouse={warehouse.root}",
        f"--namespace-suffix={warehouse.namespace_suffix}",
    ]
    assert (
        run_fetch(
            "fetch-and-forecast",
            "both",
            *plant_args[2:],
            *warehouse_args,
            "--plant-url=https://plant.invalid",
        )
        == cli.EXIT_OK
    )
    assert collect_tuples(warehouse.read(tables.DAILY_PRODUCTION), "actual_kwh") == [
        (0.5,)
    ]
    assert collect_tuples(
        warehouse.read(tables.BRONZE_WEATHER), "latitude", "longitude", "value"
    ) == [(*DEFAULT_LOCATION, 35.0)]


def test_loads_plain_readings(spark, warehouse, run):
    plain_df = batch(spark, 1, (0, "cloud_cover", 35.0)).drop(
        "ingest_seq", "batch_id", "ingested_at"
    )
    assert (
        run("load-readings", "--now", "2026-05-24T05:00", plain=plain_df) == cli.EXIT_OK
    )
    assert collect_tuples(
        warehouse.read(tables.BRONZE_WEATHER), "value", "ingested_at"
    ) == [(35.0, at(5))]


def test_issued_forecasts_are_point_in_time_and_immutable(spark, warehouse, run, feeds):
    stored_df = make_df(spark, inputs.STORED_WEATHER.schema, [])
    # The second day's production data arrives exactly when the second forecast is issued.
    issue_times = [at(23).isoformat(), at(37).isoformat()]
    assert (
        run("issue-forecasts", "--at", *issue_times, stored=stored_df, **feeds)
        == cli.EXIT_OK
    )
    feeds["telemetry"] = feeds["telemetry"].union(
        make_power_feed(spark, (9, 11, 8000.0, 12))
    )
    assert (
        run(
            "issue-forecasts",
            "--at",
            issue_times[0],
            at(71).isoformat(),
            stored=stored_df,
            **feeds,
        )
        == cli.EXIT_OK
    )
    scores = sorted(
        collect_tuples(
            warehouse.read(tables.ISSUE_SCORES),
            "issued_at",
            "forecast_kwh",
            "n_pairs",
            "mae_30d_kwh",
        )
    )
    assert scores == [
        (at(23), 1.0, 1, None),
        (at(37), 1.0, 1, 1.0),
        (at(71), pytest.approx(8 / 3), 3, 1.5),
    ]


def test_bad_settings_and_failures_exit_non_zero(
    warehouse, run, feeds, tmp_path, capsys
):
    assert run("ingest-weather") == cli.EXIT_BAD_SETTINGS
    assert (
        run("ingest-weather", "--prefix", "Not Valid", payloads=feeds["payloads"])
        == cli.EXIT_BAD_SETTINGS
    )
    assert run("check") == cli.EXIT_BAD_SETTINGS
    assert (
        run("ingest-telemetry", "--telemetry", str(tmp_path / "absent"))
        == cli.EXIT_FAILED
    )
    assert warehouse.stored_tables() == []
    with pytest.raises(SystemExit, match=str(cli.EXIT_BAD_SETTINGS)):
        cli.main(["fetch-weather", "--sites", "somewhere"])
    assert "--url, --landing, --cycle" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "--name",
                "forecast_mae",
                "--data",
                small_dir,
                "--output",
                output_path,
            ]
        )
        == cli.EXIT_OK
    )
    assert "mae_kwh" in spark.read.parquet(output_path).columns
