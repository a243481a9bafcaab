"""Test exactly-once appends to named files across failures and retries, using small synthetic documents."""

from datetime import date
from itertools import groupby

import pyarrow.fs
import pytest

from ratelake import task_files
from ratelake.plans.appending import AppendableCsvFiles
from ratelake.queries import files
from ratelake.schemas import RATE_ROW_SCHEMA
from ratelake.sinks import named_files
from ratelake.sources.csv_files import PROVIDER_FILE
from tests.brute_force import load_deliveries
from tests.support import read_csv_folder, make_document, create_files_df


def read_csv_bytes(folder):
    return {
        path.relative_to(folder).as_posix(): path.read_bytes()
        for path in folder.rglob("*.csv")
    }


def get_quarter_start(delivery):
    return date(
        delivery.received_at.year, (delivery.received_at.month - 1) // 3 * 3 + 1, 1
    )


@pytest.mark.parametrize(
    "next_codes, n_rows", [("AB", {"A": 2, "B": 1}), ("BC", {"A": 2, "B": 2, "C": 1})]
)
def test_append_interrupted_mid_line_is_recovered_exactly_once(
    spark, tmp_path, monkeypatch, next_codes, n_rows
):
    def fail_after_partial_write(additions, folder):
        with (tmp_path / "in_network/in_network_A.csv").open("ab") as file:
            file.write(b"1,5.00")
        raise OSError("disk full")

    AppendableCsvFiles(spark, str(tmp_path)).append(
        create_files_df(spark, make_document("A"))
    )
    before = read_csv_bytes(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(named_files, "apply_additions", fail_after_partial_write)
        AppendableCsvFiles(spark, str(tmp_path)).append(
            create_files_df(spark, make_document("A", "B"))
        )
    AppendableCsvFiles(spark, str(tmp_path)).append(
        create_files_df(spark, make_document(*next_codes))
    )
    assert all(
        read_csv_bytes(tmp_path)[path].startswith(content)
        for path, content in before.items()
    )
    assert {
        path: rows[1:]
        for path, rows in read_csv_folder(tmp_path / "in_network").items()
    } == {
        f"in_network_{code}.csv": [["1", "5.000000", code, *[""] * 5, "1"]] * n
        for code, n in n_rows.items()
    }


def test_header_mismatch_fails_before_modifying_files(spark, tmp_path):
    (tmp_path / "in_network").mkdir()
    (tmp_path / "in_network/in_network_B.csv").write_text(
        ",".join(RATE_ROW_SCHEMA.names) + "\n"
    )
    before = read_csv_bytes(tmp_path)
    with pytest.raises(ValueError, match="in_network_B.csv has other columns"):
        AppendableCsvFiles(spark, str(tmp_path)).append(
            create_files_df(spark, make_document("A", "B"))
        )
    assert read_csv_bytes(tmp_path) == before


@pytest.mark.parametrize("can_seek", [True, False])
def test_append_is_idempotent_on_task_retry(tmp_path, monkeypatch, can_seek):
    if not can_seek:
        filesystem = pyarrow.fs.SubTreeFileSystem("/", pyarrow.fs.LocalFileSystem())
        monkeypatch.setattr(
            task_files, "locate", lambda path: (filesystem, path.lstrip("/"))
        )
    path = str(tmp_path / "file")
    for offset, chunks in [
        (0, [b"h\n"]),
        (2, [b"a"]),
        (2, [b"ab\n", b"c\n"]),
        (2, [b"ab\n", b"c\n"]),
    ]:
        task_files.append_at_offset(path, offset, chunks)
    assert (
        tmp_path / "file"
    ).read_bytes() == b"h\nab\nc\n" and task_files.appendable_size(path, "h\n") == 7
    with pytest.raises(OSError, match="shrunk"):
        task_files.append_at_offset(path, 8, [b"d\n"])
