from tests.support import assert_same_rows, frame, trip, write_files, build_zip
from velolake.cli import main
from velolake.sources.datasets import CURRENT_ROWS
from velolake.tables import STAGING

HEADER = b"started_at,start_station_id,member_casual\n"


def test_cli_end_to_end_from_drop_folder_to_reports(spark, tmp_path, capsys):
    csv_bytes = HEADER + b"2025-01-05 08:00,7,member\n"
    drop = write_files(tmp_path / "drop", {"a.zip": build_zip(("a.csv", csv_bytes))})
    warehouse = str(tmp_path / "warehouse")
    main(["daily", "--drop", drop, "--warehouse", warehouse, "--slice-year", "2025"])
    assert "loaded" in capsys.readouterr().out

    write_files(
        tmp_path / "drop", {"late/b.csv": csv_bytes + b"2025-01-06 09:00,8,casual\n"}
    )
    main(["load", "--drop", drop, "--warehouse", warehouse])
    main(["dedupe", "--warehouse", warehouse])
    main(["salvage", "--warehouse", warehouse])
    main(["compact", "--warehouse", warehouse, "--keep-releases", "1"])
    assert "/stg_trips/" in capsys.readouterr().out
    main(["gold", "--warehouse", warehouse, "--slice-year", "2025"])

    output = str(tmp_path / "balance")
    main(["reconcile", "--warehouse", warehouse, "--output", output])
    assert_same_rows(
        spark.read.parquet(output).select("staged_rows", "unexplained_rows"), [(2, 0)]
    )

    output = str(tmp_path / "stations")
    statement = "SELECT start_station_id FROM stg_trips_2025"
    main(["sql", statement, "--warehouse", warehouse, "--output", output])
    assert_same_rows(spark.read.parquet(output), [(7,), (8,)])

    output = str(tmp_path / "usage")
    main(["report", "usage_by_user_type", "--data", warehouse, "--output", output])
    assert_same_rows(
        spark.read.parquet(output), [("Subscriber", 1, 0.5), ("Customer", 1, 0.5)]
    )

    main(["export", "--warehouse", warehouse])
    (export_file,) = (tmp_path / "warehouse").glob(
        "trip_export_csv/*/export_month=2025-01/*.csv"
    )
    assert len(export_file.read_text().splitlines()) == 3
    main(["undo", "2020-01-01", "--warehouse", warehouse, "--slice-year", "2025"])

    main(["extract", "--drop", drop, "--landing", str(tmp_path / "landing")])
    assert (tmp_path / "landing" / "a.zip" / "a.csv").read_bytes() == csv_bytes


def test_cli_stream_merge_and_publish_on_new_warehouse(spark, tmp_path):
    def run_cli(*args):
        output = str(tmp_path / f"output of {args[0]}")
        main(
            [
                *map(str, args),
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--output",
                output,
            ]
        )
        return spark.read.parquet(output)

    frame(spark, STAGING, [trip("2025-01-05", bikeid=7)] * 2).write.parquet(
        str(tmp_path / "trips")
    )
    stream_result_df = run_cli("stream", "bike_register", "--trips", tmp_path / "trips")
    assert_same_rows(stream_result_df, [("bike_register", 1)])

    rows = [{"source_file": "a.csv", "row_no": i, "ride_id": f"R{i}"} for i in (1, 2)]
    frame(spark, CURRENT_ROWS, rows).write.parquet(str(tmp_path / "rows"))
    assert_same_rows(run_cli("merge", "--rows", tmp_path / "rows"), [("inserted", 2)])

    (tmp_path / "rides.sql").write_text("SELECT ride_id FROM stg_trips;\n")
    assert_same_rows(run_cli("publish", tmp_path / "rides.sql"), [("rides", 2)])
