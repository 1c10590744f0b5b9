"""Folders of delimited files (all rows made up)."""

import csv

from casewise import presets as P
from casewise.plans.lake import files_to_silver
from casewise.sources.folders import read_folder

VALUES = [('1', 'a;b,c|d\te', 'say "hi"'), ('2', 'two\nlines\r\nand more', 'C:\\new\\'),
          ('3', ' padded ', 'ä'), ('4', None, '"'), ('5', '\\"', "it's")]


def write(path, sep, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, delimiter=sep, lineterminator="\n").writerows([header, *rows])


def test_values_survive_every_separator(spark, tmp_path):
    for n, sep in enumerate(";,|\t"):
        rows = [(b, a, c) for a, b, c in VALUES]
        write(tmp_path / f"in {n}" / "cases+1.csv", sep, [" Nombre Barrio", "ID", "Observaciones"],
              rows)
    write(tmp_path / "one.csv", ";", ["id"], [["7"]])          # reads as one column
    (tmp_path / "empty.csv").write_text("")
    got = read_folder(spark, str(tmp_path), ["id", "nombre_barrio", "observaciones", "edad"])
    assert sorted(got.collect(), key=str) == sorted(
        [(*v, None) for v in VALUES for _ in range(4)], key=str)


def test_files_become_silver_once(spark, tmp_path):
    header = ["id", "edad", "sexo", "year"]
    write(tmp_path / "in/a.csv", ";", header, [("1", "30,5", "F", "2020"), ("2", "-1", "M", "2020")])
    write(tmp_path / "in/b.csv", ",", header[::-1], [("2020", "F", "30,5", "1"), ("2021", "M", "7", "3")])
    for _ in range(2):
        silver = files_to_silver(spark, str(tmp_path / "in"), str(tmp_path / "silver"))
        assert silver.columns == list(P.CASE_COLUMNS)
        assert sorted((r["id"], r["edad"]) for r in silver.collect()) == [("1", 30.5), ("3", 7.0)]
