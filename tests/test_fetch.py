"""Tests for the fetch jobs using stubbed services. Tokens and URLs are dummy values."""

import io
import json
import urllib.error
import urllib.request
from datetime import date

import pytest

from sunledger.jobs import fetch, services
from sunledger.jobs.ingest import LoadResult
from sunledger.settings import SettingsError
from sunledger.sources import inputs, tables, web
from sunledger.sources.web import Response, Client, HttpClient
from tests.rows import answer, assert_rows_equal, at, make_df, collect_tuples
from tests.stops import crash_before_commit

SITES = [
    (1, "a", 1.5, -0.0005, None, None, 48),
    (2, "b", 2.0, 2.0, "auto", 0, None),
    (3, "c", 3.0, 3.0, None, None, None),
    (4, "d", None, None, None, None, None),
]


def make_stub_client(handler, token=None):
    class StubClient(Client):
        def get(self, request, attempt):
            return handler(request, attempt)

    StubClient.token = token
    return StubClient()


def test_weather_fetch_retries_persists_and_resumes(spark, tmp_path, caplog):
    def flaky_handler(request, attempt):
        if request["site_id"] == 3:
            raise TimeoutError
        return (
            Response(200, json.dumps(request["params"]))
            if attempt >= request["site_id"]
            else Response(429, "slow down")
        )

    def run_fetch(handler):
        sites_df = make_df(spark, inputs.SITES.schema, SITES)
        outcomes_df = fetch.get_weather_outcomes(
            sites_df,
            fetch.fetch_weather(
                sites_df, make_stub_client(handler), str(tmp_path), "cycle"
            ),
        )
        return outcomes_df, {row.site_id: row for row in outcomes_df.collect()}

    outcomes_df, first_run = run_fetch(flaky_handler)
    assert {site: (row.outcome, row.attempts) for site, row in first_run.items()} == {
        1: ("fetched", 1),
        2: ("fetched", 2),
        3: ("fetch_failed", 3),
        4: ("config_error", 0),
    }
    assert json.loads(first_run[1].payload) == {
        "latitude": "1.500000",
        "longitude": "-0.000500",
        "hourly": "sunshine_duration,shortwave_radiation,direct_radiation,cloud_cover",
        "timezone": "UTC",
        "past_hours": "24",
        "forecast_hours": "48",
    }
    assert "without latitude,longitude" in caplog.text
    assert not fetch.all_fetched(outcomes_df)

    outcomes_df, second_run = run_fetch(
        lambda request, attempt: Response(200, "second run")
    )
    assert [second_run[site] == first_run[site] for site in (1, 2, 3, 4)] == [
        True,
        True,
        False,
        True,
    ]
    assert second_run[3].payload == "second run"
    assert fetch.all_fetched(outcomes_df)

    log_df = (
        inputs.PAYLOADS.read(spark, str(tmp_path))
        .drop("http_status", "payload")
        .dropna()
    )
    assert log_df.count() == log_df.select("fetch_id").distinct().count() == 7


def test_committed_fetch_batches_survive_crash(spark, tmp_path, monkeypatch):
    sites_df = make_df(
        spark,
        inputs.SITES.schema,
        [(site, "", site // 2 / 1, 0.0, None, None, None) for site in range(24)],
    )
    original_send = web.send_requests
    batch_succeeds = iter([True, False])
    monkeypatch.setattr(web, "REQUESTS_PER_COMMIT", 6)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(
            web,
            "send_requests",
            lambda *args: original_send(*args) if next(batch_succeeds) else None,
        )
        fetch.fetch_weather(
            sites_df,
            make_stub_client(lambda *_: Response(200, "first")),
            str(tmp_path),
            "cycle",
        )
    log_df = fetch.fetch_weather(
        sites_df,
        make_stub_client(lambda *_: Response(200, "second")),
        str(tmp_path),
        "cycle",
    )
    assert log_df.count() == 12
    assert set(
        collect_tuples(fetch.get_weather_outcomes(sites_df, log_df), "payload")
    ) == {("first",), ("second",)}


def test_weather_load_reports_failures_and_resumes(spark, warehouse, tmp_path):
    def run_load(responses, cycle="cycle"):
        client = make_stub_client(
            lambda request, attempt: responses[request["site_id"]]
        )
        sites_df = make_df(spark, inputs.SITES.schema, SITES)
        return services.fetch_and_load_weather(
            warehouse, sites_df, client, str(tmp_path), cycle
        )

    with pytest.raises(SettingsError):
        run_load({}, cycle="")
    assert run_load(
        dict.fromkeys([1, 2, 3], Response(200, "{}")), cycle="empty"
    ).all_fetched
    assert warehouse.stored_tables() == []
    with crash_before_commit(tables.BRONZE_WEATHER):
        run_load(
            {
                1: Response(200, answer([0, 1, 1], cloud_cover=[1, 2, 3])),
                2: Response(200, "{cut"),
                3: Response(500),
            }
        )
    resumed = run_load({3: Response(500)})
    assert (resumed.all_fetched, resumed.load) == (False, LoadResult(3, 2, 1))
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("latitude", "value"),
        [(1.5, 1.0), (1.5, 3.0)],
    )


def test_http_client_encodes_request_and_returns_error_response(monkeypatch):
    sent_requests = []

    def raise_not_found(request, timeout):
        sent_requests.append(
            (request.full_url, request.get_header("Authorization"), timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO(b"no such place")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    client = HttpClient("https://service.invalid/v1", token="made-up", timeout_s=5)
    response = client.get({"params": {"timezone": "Europe/Madrid"}}, attempt=1)
    assert (response.http_status, response.payload) == (404, "no such place")
    assert sent_requests == [
        ("https://service.invalid/v1?timezone=Europe%2FMadrid", "Bearer made-up", 5)
    ]
    assert "made-up" not in repr(client)
