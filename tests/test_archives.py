"""Archive extraction tests. The malicious entry names are synthetic."""

import hashlib
from pathlib import Path

from tests import plain_files
from tests.support import assert_same_rows, collect_records, write_files, build_zip
from velolake.sources.archives import extract_archives
from velolake.sources.drop_folder import list_drop_folder
from velolake.sources.queries import expand_archives


def test_manifest_lists_every_entry_of_the_top_level_archives(spark, data_dir):
    expected = []
    for path, _, data in plain_files.read_trip_files(data_dir):
        if "/" in path or not path.endswith(".zip"):
            continue
        entries = plain_files.read_archive_entries(data)
        if entries is None:
            expected.append((path, "", "bad_archive", None, None))
        for name, entry_bytes in (entries or {}).items():
            if entry_bytes is None:
                expected.append((path, name, "damaged", None, None))
            else:
                digest = hashlib.sha256(entry_bytes).hexdigest()
                expected.append((path, name, "extracted", len(entry_bytes), digest))
    assert_same_rows(expand_archives(spark, data_dir), expected)


def test_extraction_is_idempotent_and_prevents_path_traversal_and_collisions(
    spark, tmp_path
):
    names = [
        "trips.csv",
        "../../out.csv",
        "/abs.csv",
        "..",
        "a",
        "a/b",
        "a_b",
        "x.gz",
        "é" * 300,
    ]
    archives = {
        archive: build_zip(*((name, f"{archive} {name}") for name in names))
        for archive in ("one.zip", "other one.zip")
    }
    files = list_drop_folder(spark, write_files(tmp_path / "drop", archives))
    landing_dir = tmp_path / "landing"

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    input_mtimes = get_file_mtimes()
    manifest = collect_records(
        extract_archives(files, str(landing_dir), piece_bytes=200)
    )
    manifest_by_path = {
        Path(row["location"].removeprefix("file:")): row for row in manifest
    }
    assert len(manifest) == len(manifest_by_path) == 2 * len(names)
    assert get_file_mtimes().keys() - input_mtimes.keys() == manifest_by_path.keys()
    for path, row in manifest_by_path.items():
        assert path.resolve().parent.parent == landing_dir
        assert path.read_text() == f"{row['archive_path']} {row['member_name']}"

    mtimes_before_rerun = get_file_mtimes()
    assert_same_rows(extract_archives(files, str(landing_dir)), manifest)
    assert get_file_mtimes() == mtimes_before_rerun
