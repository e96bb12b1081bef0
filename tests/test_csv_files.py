"""A folder of files becomes the table of its numbered lines."""

import pytest

from tradelens.plans.trade_build import csv_folder_to_trades
from tradelens.sources.csv_files import read_file_lines

FILES = {"a b+c%.csv": ["x,y", "1,2\r", "", " 3 "], "deep/er/b.csv": [str(i) for i in range(500)]}


def test_lines_keep_their_file_number_and_text(spark, tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode())
    found = {(r.file_path, r.line_no, r.line) for r in read_file_lines(spark, str(tmp_path / "in")).collect()}
    assert found == {(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)}


def test_a_folder_without_files_fails(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        csv_folder_to_trades(spark, str(tmp_path / "empty"), str(tmp_path / "out"))


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv", "_old/x.csv"])
def test_files_that_spark_would_skip_are_named(spark, tmp_path, name):
    path = tmp_path / "in" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("x\n")
    (tmp_path / "in" / "_SUCCESS").write_text("")
    with pytest.raises(ValueError, match=name):
        read_file_lines(spark, str(tmp_path / "in"))
