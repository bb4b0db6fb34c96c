"""Tests for the command-line interface."""

import csv
import io
import json
from pathlib import Path

from reelhouse import queries
from reelhouse.cli import main
from reelhouse.plans.export import read_catalogue
from reelhouse.plans.ingest import envelope_table
from reelhouse.plans.reporting import quota_ledger
from reelhouse.sources.warehouse import Warehouse
from tests.expected import expected_rows
from tests.helpers import (
    assert_same_rows,
    sorted_column_values,
    make_input_df,
    march_datetime,
    stage,
    distinct_tuples,
    video,
)


def test_failed_quality_gate_returns_nonzero_exit_code(warehouse):
    stage(warehouse, video("a"), video("b", -1))
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        main(["validate", *warehouse_args])
        == main(["gated-load", *warehouse_args])
        == 1
    )
    assert (
        main(
            [
                "gated-load",
                *warehouse_args,
                "--clean",
                "--run-time",
                "2025-03-02T01:00+01:00",
            ]
        )
        == 0
    )
    assert distinct_tuples(warehouse.core.read(), "video_id", "created_at") == {
        ("a", march_datetime(2))
    }


def test_missing_inputs_return_nonzero_exit_code(warehouse, tmp_path):
    assert (
        main(
            [
                "quality",
                "--warehouse",
                warehouse.root,
                "--inputs",
                str(tmp_path / "absent"),
            ]
        )
        == 1
    )


def test_extracts_single_channel_to_custom_location(spark, tmp_path, odd_dir):
    root = str(tmp_path / "root")
    landing_dir = str(tmp_path / "elsewhere")
    options = [
        "--inputs",
        odd_dir,
        "--channel",
        "Busy_One",
        "--max-videos",
        "2",
        "--location",
        "landing",
        landing_dir,
    ]
    assert main(["extract", "--warehouse", root, *options]) == 0
    landed_df = envelope_table(Warehouse(spark, root, {"landing": landing_dir})).read()
    assert (
        set(sorted_column_values(landed_df, "channel_handle")) == {"Busy_One"}
        and max(sorted_column_values(landed_df, "total_videos")) == 2
    )


def test_lists_and_runs_queries(spark, tmp_path, odd_dir, capsys):
    assert main(["list-queries"]) == 0
    listed_queries = json.loads(capsys.readouterr().out)
    assert listed_queries.keys() == queries.discover_queries().keys() and all(
        listed_queries.values()
    )
    assert (
        main(
            [
                "query",
                "--name",
                "store_row_counts",
                "--inputs",
                odd_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_output_is_not_truncated(spark, warehouse, tmp_path, capsys):
    rows = [
        {"video_id": str(n), "channel_handle": "a", "title": "long " * 50}
        for n in range(150)
    ]
    warehouse.core.overwrite(make_input_df(spark, "core_videos", *rows))
    show_args = [
        "show-videos",
        "--warehouse",
        warehouse.root,
        "--channel",
        "a",
        "--count",
        "150",
    ]
    assert main(show_args) == main([*show_args, "--output", str(tmp_path / "out")]) == 0
    assert [
        json.loads(line)["title"] for line in capsys.readouterr().out.splitlines()
    ] == ["long " * 50] * 150
    assert spark.read.parquet(str(tmp_path / "out")).count() == 150


def test_catalogue_export_is_standard_csv_and_overwritten_on_rerun(
    spark, warehouse, tmp_path, capsys
):
    texts = [
        'a,"b"',
        '"',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb\n",
        "\n",
        " x ",
        "\t",
        "#x",
        "\0",
        '\0"',
        "\ufeffé🎬",
        "null",
    ]
    export_dir = str(tmp_path / "export")
    for run_texts in (texts[:1], texts):
        rows = [
            {
                "video_id": text,
                "duration": text,
                "tags": [text, None],
                "created_at": march_datetime(1),
            }
            for text in run_texts
        ]
        warehouse.core.overwrite(make_input_df(spark, "core_videos", *rows))
        assert (
            main(
                [
                    "export-catalogue",
                    "--warehouse",
                    warehouse.root,
                    "--output",
                    export_dir,
                ]
            )
            == 0
        )
        csv_dir = Path(
            json.loads(capsys.readouterr().out)["files"].removeprefix("file:")
        )
    csv_rows = [
        row
        for file in csv_dir.glob("*.csv")
        for row in csv.DictReader(io.StringIO(file.read_bytes().decode(), ""))
    ]
    actual = [
        (row["video_id"], json.loads(row["tags"]), row["view_count"], row["created_at"])
        for row in csv_rows
    ]
    assert sorted(actual) == [
        (text, [text, None], "", "2025-03-01T00:00:00.000000") for text in sorted(texts)
    ]
    assert distinct_tuples(
        read_catalogue(spark, export_dir), "video_id", "duration"
    ) == {(text, text) for text in texts}


def test_warehouse_commands_end_to_end(warehouse, odd_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    input_args = ["--inputs", odd_dir]

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    run_cli("init", *warehouse_args, *input_args)
    assert "video_history" in run_cli("show-tables", *warehouse_args)
    assert "recency_rank" in run_cli(
        "show-videos", *warehouse_args, "--channel", "Busy_One", "--count", "3"
    )
    assert "missing_video_id" in run_cli("screen-feed", *warehouse_args, *input_args)
    assert "remaining" in run_cli(
        "show-quota", *input_args, "--run-time", "2025-03-13T13:00"
    )

    run_cli("archive", *warehouse_args, *input_args)
    assert "busy_one_2025" in run_cli(
        "show-archive", *warehouse_args, "--channel", "BUSY_ONE"
    )
    assert "extraction_20250313_" in run_cli(
        "show-archive", *warehouse_args, "--day", "2025-03-13"
    )
    assert "total" in run_cli("show-archive", *warehouse_args)
    unknown_manifest, busy_manifest = map(
        json.loads,
        run_cli("show-manifest", *warehouse_args, "--handles", "BUSY_one", "?").split(
            "\n"
        )[:2],
    )
    assert (
        unknown_manifest["found"],
        busy_manifest["found"],
        len(busy_manifest["extraction_history"]),
    ) == (False, True, 50)
    assert (
        json.loads(
            run_cli("show-cost", *input_args, "--account", "99", "--videos", "101")
        )["estimated_cost"]
        == 7
    )
    assert "part=2025-03-13" in run_cli(
        "expire-logs", *warehouse_args, "--run-time", "2025-05-01"
    )
    assert "archive/logs" in run_cli("show-reclaimable", *warehouse_args)

    run_cli("update-reports", *warehouse_args, *input_args)
    assert_same_rows(
        quota_ledger(warehouse).read(), expected_rows("quota_ledger", odd_dir)
    )

    version_count = json.loads(
        run_cli("rebuild-history", *warehouse_args, *input_args)
    )["versions"]
    assert version_count == len(expected_rows("history_rebuild", odd_dir))
    assert "added" not in run_cli(
        "correct-history", *warehouse_args, *input_args, "--since", "2025-04-01"
    )

    run_cli("restore-core", *warehouse_args, "--moment", "2025-02-15")
    assert_same_rows(
        warehouse.core.read(), expected_rows("restore_core_from_history", odd_dir)
    )
    run_cli("export-staging", *warehouse_args, "--output", str(tmp_path / "export"))
    assert (
        json.loads(
            run_cli("load-files", *warehouse_args, "--files", str(tmp_path / "export"))
        )["inserted"]
        == 0
    )


def test_streams_loose_files_into_staging(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "one.json").write_text(json.dumps({"videos": [video("a")]}))
    options = [
        "stream",
        "--warehouse",
        warehouse.root,
        "--inbox",
        str(inbox),
        "--loose",
    ]
    assert main([*options, "--job", "core_stream"]) == 1
    assert main([*options, "--job", "staging_stream"]) == 0
    assert sorted_column_values(warehouse.staging.read(), "video_id") == ["a"]


def test_docs_list_every_query():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in queries.discover_queries() if f"`{name}`" not in guide
    ] == []
