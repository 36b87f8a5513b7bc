import json

import pandas as pd
import pytest

from cataloom import cli
from cataloom.sources.catalogue import scan_table
from cataloom.sources.transports import HttpTransport
from tests.builders import (
    timestamp_at,
    make_detail,
    make_record,
    make_response,
    make_small_site,
)
from tests.support import sorted_rows, write_rows, write_tables


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "api_sites": [(1, "s")],
        "responses": [
            make_response(url, *document) for url, document in make_small_site().items()
        ],
        "load_runs": [(4, None, timestamp_at(0))],
        "load_records": [make_record(1, 4, id_=7, hp=3)],
    }
    return write_tables(tmp_path / "data", tables)


def read_stored_ids(spark, root):
    return sorted(row.id for row in scan_table(spark, root, "entity").collect())


def test_ingest_report_and_export(spark, data_dir, root, tmp_path, capsys):
    options_file, reports_dir, export_dir = (
        tmp_path / name for name in ("options", "reports", "export")
    )
    options_file.write_text(f"--catalogue={root}\n")
    cli.main(["ingest", "--data", data_dir, f"@{options_file}"])
    cli.main(
        ["report", f"@{options_file}", "--out", str(reports_dir), "--focus", "speed"]
    )
    assert "x/y" in capsys.readouterr().out

    cli.main(
        [
            "show",
            str(reports_dir),
            "count_by_tag",
            "--out",
            str(export_dir),
            "--format",
            "csv",
        ]
    )
    exported_pdf = pd.concat(map(pd.read_csv, export_dir.glob("*.csv")))
    assert sorted_rows(exported_pdf.to_numpy()) == [("x", 1), ("y", 1)]


def test_crawl_all_collections_and_refresh(spark, root, tmp_path, monkeypatch):
    bodies = {
        url: json.dumps(document) for url, (_, document) in make_small_site().items()
    }
    monkeypatch.setattr(
        cli, "HttpTransport", lambda: HttpTransport(lambda url: (200, bodies[url]))
    )
    path_args = ["--crawl-dir", str(tmp_path / "crawl"), "--catalogue", root]
    cli.main(["crawl", "--sites", "s", "--all-collections", *path_args])
    assert read_stored_ids(spark, root) == [1, 2, 5]

    bodies["d4"] = json.dumps(make_detail(4))
    cli.main(["refresh", "--sites", "s", "--max-age-hours", "0", *path_args])
    assert read_stored_ids(spark, root) == [1, 2, 4, 5]


def test_backfill_replay_and_follow_load_cumulatively(spark, data_dir, root, tmp_path):
    cli.main(["backfill", "--data", data_dir, "--catalogue", root])
    cli.main(["replay", "--data", data_dir, "--catalogue", root])
    write_rows(
        tmp_path / "inbox" / "new.parquet", "load_records", [make_record(2, 5, id_=8)]
    )
    cli.main(
        [
            "follow",
            "load_records",
            "--inbox",
            str(tmp_path / "inbox"),
            "--catalogue",
            root,
        ]
    )
    assert read_stored_ids(spark, root) == [1, 2, 5, 7, 8]


def test_update_loads_selected_collections_and_records_progress(
    spark, data_dir, root, capsys
):
    cli.main(
        [
            "update",
            "--data",
            data_dir,
            "--catalogue",
            root,
            "--collections",
            "generation-ii",
        ]
    )
    assert read_stored_ids(spark, root) == [5]

    capsys.readouterr()
    cli.main(["status", root])
    status = json.loads(capsys.readouterr().out)
    assert {"entity", "entity_attr"} < set(status["tables"])
    assert list(status["properties"]) == ["documents_version", "updated_at"]


def test_update_retire_and_rewrite_with_multi_file_response_log(spark, root, tmp_path):
    path_args = ["--data", str(tmp_path), "--catalogue", root]
    responses = [
        make_response(url, *document) for url, document in make_small_site().items()
    ]
    write_rows(tmp_path / "api_sites.parquet", "api_sites", [(1, "s")])
    write_rows(tmp_path / "responses.parquet" / "0.parquet", "responses", responses)
    cli.main(["update", *path_args])
    assert read_stored_ids(spark, root) == [1, 2]

    gone_response = make_response("d2", "detail", None, minute=1, status=410)
    write_rows(
        tmp_path / "responses.parquet" / "1.parquet", "responses", [gone_response]
    )
    cli.main(["retire", *path_args])
    cli.main(["rewrite", root])
    assert read_stored_ids(spark, root) == [1]


def test_named_queries_can_be_listed_and_run(data_dir, capsys):
    cli.main(["list"])
    assert "list_members" in capsys.readouterr().out
    cli.main(["query", "list_members", "--data", data_dir])
    assert "m9" in capsys.readouterr().out
