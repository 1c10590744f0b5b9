"""Parsing of delivered files held as text lines; all lines are made up for the tests."""

from casewise.sources.delimited import parse_batches, sniff_batches

FILES = {
    1: ["id;;edad;", "7;x;30;", "8;;", ";;;"],
    2: [' Id ,"Pac, Hos",Edad', '1,"a,""b""",3,4', ""],
    3: ["", "1;2"],
    4: ["id|edad", "5|"],
    5: ['id;"edad;x', "1;2"],
}


def test_lines_keep_the_place_of_their_fields(spark):
    lines = spark.createDataFrame(
        [(b, n, line) for b, rows in FILES.items() for n, line in enumerate(rows, 1)],
        "batch_id long, line_no int, line string")
    sniffed = sniff_batches(lines)
    found = {r["batch_id"]: (r["sep"], r["columns"], r["n_columns"], r["readable"],
                             r["data_lines"]) for r in sniffed.collect()}
    assert found[1] == (";", ["id", "", "edad", ""], 4, True, 3)
    assert found[2] == (",", ["id", "pac,_hos", "edad"], 3, True, 1)
    assert found[3] == (";", [""], 1, False, 1)
    assert found[4] == ("|", ["id", "edad"], 2, True, 1)
    assert found[5][0] == ";" and found[5][1][0] == "id"
    got = parse_batches(lines, sniffed, ["id", "edad", "pac,_hos"])
    rows = {(r["batch_id"], r["line_no"]): tuple(r)[:3] for r in got.collect()}
    rows.pop((5, 2), None)
    assert rows == {(1, 2): ("7", "30", None), (1, 3): ("8", None, None), (1, 4): (None,) * 3,
                    (2, 2): ("1", "3", 'a,"b"'), (4, 2): ("5", None, None)}
