"""Loading only the files that are new. Their content is made up, and some lines are broken on purpose."""

import os

import pytest

from shopstrata.plans.raw import load_files, build_load_report
from shopstrata.sources.schemas import SELLERS
from shopstrata.streaming.ingest import start_ingest
from shopstrata.streaming.sinks import Sinks, await_all
from tests.support import assert_same_rows, write_files


@pytest.fixture
def ingest(warehouse, tmp_path):
    """Lands a file for each named seller, with so many bad lines, and returns the sellers loaded by now."""

    def run(**bad_lines):
        files = {
            f"sellers/{key}.csv": f"header\n{key},,,\n" + "bad\n" * bad
            for key, bad in bad_lines.items()
        }
        await_all(
            start_ingest(write_files(tmp_path, files), Sinks(warehouse), [SELLERS])
        )
        return sorted(
            row["seller_id"] for row in warehouse.read("raw.sellers").collect()
        )

    return run


def test_each_file_is_loaded_once_under_its_own_budget(ingest, warehouse):
    assert ingest() == []
    assert ingest(a=1, b=11) == ["a"]
    assert ingest(c=0) == ingest() == ["a", "c"]
    assert_same_rows(
        build_load_report(warehouse, [SELLERS]), [("sellers", 3, 1, 2, 12)]
    )


def test_a_replayed_batch_overwrites_its_own_rows(ingest, tmp_path):
    ingest(a=0)
    ingest(b=0)
    # Without its commit the second batch counts as unfinished.
    commits = list(tmp_path.glob("warehouse/raw/sellers/ingest-*/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert ingest(c=0) == ["a", "b", "c"]


def test_a_full_load_in_between_doubles_nothing(ingest, warehouse, tmp_path):
    ingest(a=0)
    load_files(
        warehouse,
        SELLERS,
        write_files(tmp_path / "sellers", {"b.csv": "header\nb,,,\n"}),
    )
    assert ingest(c=0) == ["a", "b", "c"]


def test_a_build_is_extended_without_reading_its_files_again(
    ingest, warehouse, tmp_path
):
    files = {
        "archived.csv": "header\narchived,,,\nbad\n",
        "kept.csv": "header\nkept,,,\n",
    }
    load_files(warehouse, SELLERS, write_files(tmp_path / "sellers", files))
    (tmp_path / "sellers/archived.csv").rename(tmp_path / "archived.csv")
    write_files(tmp_path, {"sellers/kept.csv": "header\nread again,,,\n"})
    assert ingest() == ["archived", "kept"]
    assert (
        ingest(**{"new {1}+%20[a]": 0})
        == ingest()
        == ["archived", "kept", "new {1}+%20[a]"]
    )
    assert_same_rows(build_load_report(warehouse, [SELLERS]), [("sellers", 3, 0, 3, 1)])


def test_rows_from_a_file_elsewhere_stay_and_do_not_hide_a_namesake(
    ingest, warehouse, tmp_path
):
    write_files(tmp_path, {"other/a.csv": "header\nelsewhere,,,\n"})
    load_files(warehouse, SELLERS, f"{tmp_path}/other/a.csv")
    assert ingest(a=0) == ["a", "elsewhere"]


def test_a_late_copy_of_an_old_file_is_not_ignored(ingest, tmp_path):
    ingest(a=0)
    write_files(tmp_path, {"sellers/old.csv": "header\nold,,,\n"})
    os.utime(tmp_path / "sellers/old.csv", (1, 1))
    assert ingest() == ["a", "old"]


def test_a_mistyped_landing_folder_is_an_error(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        start_ingest(f"{tmp_path}/typo", Sinks(warehouse))
