"""Test fetching against fake sites served by an injected `get`, without network access."""

import http.client
import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from datetime import timedelta
from email import message_from_string

import pytest

from cataloom.plans import fetching, updates
from cataloom.sources.catalogue import catalogue_rows
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import create_small_df
from cataloom.sources.transports import HttpClient, HttpTransport, http_get
from cataloom.streaming.runner import read_stream
from tests.builders import timestamp_at, make_response, make_small_site, table
from tests.support import sorted_rows, stop_before_publishing

# The response log is created empty, then each crawl hop commits a new version.
DETAILS_VERSION = 5


@pytest.fixture
def journal(tmp_path):
    """Create the file where the transport logs each request's URL, start time and end time."""
    path = tmp_path / "requests.jsonl"
    path.touch()
    return path


@pytest.fixture
def transport(journal):
    bodies = {
        url: json.dumps(document) for url, (_, document) in make_small_site().items()
    }

    def fake_get(url):
        start = time.time()
        time.sleep(0.03)
        with journal.open("a") as log_file:
            log_file.write(json.dumps([url, start, time.time()]) + "\n")
        if url == "unreachable":
            raise ConnectionError("no route")
        return (200, bodies[url]) if url in bodies else (404, "not here")

    return HttpTransport(fake_get, threads_per_task=2)


def read_logged_requests(journal):
    return [json.loads(line) for line in journal.read_text().splitlines()]


def requested_urls(journal):
    return sorted(url for url, _, _ in read_logged_requests(journal))


def make_failing_transport(failing_url, transport):
    return HttpTransport(
        lambda url, get=transport.get: (503, "") if url == failing_url else get(url)
    )


def read_entity_names(snapshot):
    return {row.name for row in snapshot.read("entity").collect()}


def make_url_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_fetches_each_url_once_and_isolates_failures(spark, root, transport, journal):
    urls_df = make_url_df(spark, ["m3", "m3", "missing", "unreachable", "", None])
    assert sorted_rows(fetching.fetch_urls(urls_df, transport, root)) == [
        ("m3", 200, '{"varieties": []}', None, True),
        ("missing", 404, "not here", None, False),
        ("unreachable", None, None, "ConnectionError: no route", False),
    ]
    assert fetching.fetch_urls(urls_df, transport, root).count() == 3
    assert requested_urls(journal) == ["m3", "missing", "unreachable"]


def test_requests_respect_concurrency_limit(spark, root, transport, journal):
    fetching.fetch_urls(
        make_url_df(spark, map(str, range(80))), transport, root, max_parallel=5
    )
    intervals = [(start, end) for _, start, end in read_logged_requests(journal)]
    in_flight_counts = [
        sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
    ]
    assert 2 <= max(in_flight_counts) <= 5


def test_restart_fetches_only_uncommitted_urls(spark, root, transport, journal):
    urls = {str(i) for i in range(30)}
    with stop_before_publishing(version=3):
        fetching.fetch_urls(
            make_url_df(spark, urls), transport, root, urls_per_commit=10
        )
    committed_urls = {
        row.url for row in Snapshot.open(spark, root).read(fetching.RESPONSES).collect()
    }
    assert set() < committed_urls < urls

    journal.write_text("")
    responses_df = fetching.fetch_urls(make_url_df(spark, urls), transport, root)
    assert requested_urls(journal) == sorted(urls - committed_urls)
    assert sorted(row.url for row in responses_df.collect()) == sorted(urls)


def test_interrupted_crawl_resumes_and_fetches_only_selected_collections(
    spark, tmp_path, root, transport, journal
):
    sites_df = table(spark, "api_sites", [(1, "s"), (2, "s")])
    with stop_before_publishing(version=DETAILS_VERSION):
        fetching.crawl_sites(sites_df, transport, tmp_path / "crawl", root)
    assert not {"c2", "m5", "d5"} & set(requested_urls(journal))

    journal.write_text("")
    snapshot = fetching.crawl_sites(sites_df, transport, tmp_path / "crawl", root)
    assert requested_urls(journal) == ["d1", "d2", "d4"]
    assert {row.name for row in catalogue_rows(snapshot).collect()} == {"one", "two"}


def test_refetch_frontier_can_be_used_as_fetch_queue(spark, tmp_path, root, transport):
    prior_responses = [
        make_response(url, *document, status=503 if url in ("c2", "d1") else 200)
        for url, document in make_small_site().items()
    ]
    sites_df = table(spark, "api_sites", [(1, "s")])
    frontier_df = fetching.refetch_frontier(
        sites_df, table(spark, "responses", prior_responses), tmp_path / "queue"
    )
    responses_df = fetching.fetch_urls(frontier_df, transport, root)
    assert sorted_rows(responses_df.select("url", "ok")) == [
        ("c2", True),
        ("d1", True),
        ("m9", False),
    ]


def test_failed_fetch_is_queued_and_recovered_on_refresh(
    spark, tmp_path, root, transport, journal
):
    sites_df = table(spark, "api_sites", [(1, "s")])
    crawl_dir = tmp_path / "crawl"

    def ingest_response_stream():
        stream_df = read_stream(spark, f"{crawl_dir}/responses/*", "responses")
        return updates.ingest_changes(sites_df, stream_df, tmp_path / "follower")

    initial_snapshot = fetching.crawl_sites(
        sites_df, make_failing_transport("m1", transport), crawl_dir, root
    )
    assert (
        read_entity_names(initial_snapshot)
        == read_entity_names(ingest_response_stream())
        == {"two"}
    )
    responses_df = Snapshot.open(spark, crawl_dir).read(fetching.RESPONSES)
    frontier_df = fetching.refetch_frontier(sites_df, responses_df, tmp_path / "queue")
    assert ("member", "m1", "failed", 1) in frontier_df.collect()

    journal.write_text("")
    refreshed_snapshot = fetching.refresh_crawl(sites_df, transport, crawl_dir, root)
    assert requested_urls(journal) == ["d1", "m1", "m9"]
    assert (
        read_entity_names(refreshed_snapshot)
        == read_entity_names(ingest_response_stream())
        == {"one", "two"}
    )
    responses_df = Snapshot.open(spark, crawl_dir).read(fetching.RESPONSES)
    assert responses_df.dtypes == table(spark, "responses", []).dtypes
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 12
    )


def test_interrupted_refresh_resumes_and_defers_retries_to_next_run(
    spark, tmp_path, root, transport, journal
):
    stale_urls = ("c1", "d1")
    prior_responses = [
        make_response(url, *doc, int(url not in stale_urls))
        for url, doc in make_small_site().items()
    ]
    crawl_dir = fetching.open_log(
        spark, tmp_path / "crawl", table(spark, "responses", prior_responses)
    ).root

    def refresh_and_list_requests(minute):
        journal.write_text("")
        sites_df = table(spark, "api_sites", [(1, "s")])
        time_args = (timestamp_at(minute), timedelta(hours=1))
        fetching.refresh_crawl(
            sites_df, transport, crawl_dir, root, ["generation-i"], *time_args
        )
        return requested_urls(journal)

    with stop_before_publishing(version=5):
        refresh_and_list_requests(60.5)
    assert requested_urls(journal) == ["c1", "d1", "m9"]
    assert refresh_and_list_requests(60.5) == ["d1"]
    assert refresh_and_list_requests(61) == ["m9"]


def test_full_crawl_does_not_publish_when_required_index_is_unavailable(
    spark, tmp_path, root, transport
):
    sites_df = table(spark, "api_sites", [(1, "s")])
    failing_transport = make_failing_transport("s/generation", transport)
    with pytest.raises(RuntimeError, match="s/generation"):
        fetching.crawl_sites(
            sites_df,
            failing_transport,
            tmp_path / "log",
            root,
            mode="full",
            require_indexes=True,
        )
    assert Snapshot.open(spark, root).version == 0


def test_client_reuses_connection_across_redirects_and_resets(monkeypatch):
    connected_hosts, requested_paths = [], []

    class FakeConnection:
        def __init__(self, host, timeout):
            connected_hosts.append(host)

        def request(self, method, target, headers):
            requested_paths.append(target)
            if len(requested_paths) == 3:
                raise ConnectionResetError

        def getresponse(self):
            status = 301 if requested_paths[-1] == "/old" else 200
            headers = message_from_string("Location: /new?page=1")
            return urllib.response.addinfourl(io.BytesIO(b"text"), headers, "", status)

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    client = HttpClient()
    urls = [
        "https://one.example/old",
        "https://one.example/more",
        "https://two.example",
    ]
    assert list(map(client.get, urls)) == [(200, "text")] * 3
    assert requested_paths == ["/old", "/new?page=1", "/more", "/more", "/"]
    assert connected_hosts == ["one.example", "two.example"]


@pytest.mark.parametrize("status", [200, 404])
def test_http_get_returns_status_and_decoded_body(monkeypatch, status):
    def fake_urlopen(request, timeout):
        headers = message_from_string("Content-Type: text/plain; charset=latin-1")
        content = io.BytesIO("é".encode("latin-1"))
        if status >= 400:
            raise urllib.error.HTTPError(request.full_url, status, "", headers, content)
        return urllib.response.addinfourl(content, headers, request.full_url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://site.example/") == (status, "é")


@pytest.mark.parametrize("get", [http_get, HttpClient().get])
def test_rejects_local_file_urls(journal, get):
    with pytest.raises(ValueError, match="http"):
        get(journal.as_uri())
