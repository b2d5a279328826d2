"""Archive text files: columns by header name, nulls kept, one score file per post file."""

import gzip
import os
from placepulse.sources.sinks import write_score_files
from placepulse.sources.tables import list_files, read_health_csv, read_post_files, read_score_files

POST_HEADER = ["message_id", "user_id", "date", "text", "latitude", "longitude", "GPS", "spatialerror"]


def write(path, lines, sep="\t"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt") if path.suffix == ".gz" else open(path, "w") as out:
        out.writelines(sep.join(line) + "\n" for line in lines)


def test_posts_are_read_by_name_in_any_order(spark, tmp_path):
    row = dict(zip(POST_HEADER, ["1", "u", "2020-01-01 00:00:00", "made-up post", "40.0", "-90.0", "True", "10"]))
    other = ["extra", *reversed(POST_HEADER)]
    write(tmp_path / "2020_01_01_00_00.csv.gz", [POST_HEADER, [row[c] for c in POST_HEADER]])
    write(tmp_path / "2021_01_01_00_00.csv.gz", [other, [{**row, "extra": "x"}[c] for c in other]])
    (tmp_path / "2022_01_01_00_00.csv.gz").write_bytes(b"")
    rows = read_post_files(spark, str(tmp_path))[0].collect()
    assert sorted(r.source_file for r in rows) == ["2020_01_01_00_00", "2021_01_01_00_00"]
    assert all({c: r[c] for c in POST_HEADER} == row for r in rows)


def test_files_of_any_header_are_read_in_one_scan(spark, tmp_path, capsys):
    for year in range(2010, 2016):
        header = [f"extra{year}", *POST_HEADER]
        write(tmp_path / f"{year}_01_01_00_00.csv.gz", [header, [str(year)] * len(header), ["short", "row"]])
    rows = read_post_files(spark, str(tmp_path))[0]
    rows.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert sorted((r.message_id, r.text) for r in rows.collect()) == sorted([("row", None)] * 6 + [(str(y), str(y)) for y in range(2010, 2016)])


def test_health_files_with_extra_columns(spark, tmp_path):
    names = ["StateAbbr", "StateDesc", "TractFIPS", "TotalPopulation", "MAMMOUSE_CrudePrev", "MHLTH_CrudePrev"]
    write(tmp_path / "a_2020_release_20200101.csv", [names, ["AL", "Alabama", "01001020100", "1912", "70.5", ""]], ",")
    r = read_health_csv(spark, str(tmp_path))[0].first()
    assert (r.source_file, r.StateAbbr, r.TractFIPS, r.TotalPopulation) == ("a_2020_release_20200101.csv", "AL", "01001020100", 1912)
    assert (r.MHLTH_CrudePrev, r.MAMMOUSE_CrudePrev) == (None, 70.5)


def test_unreadable_files_are_reported_and_others_read(spark, tmp_path):
    write(tmp_path / "score_x.csv.gz", [["message_id", "points"], ["1", "0.5"]])
    write(tmp_path / "score_y.csv.gz", [["score", "message_id"], ["0.5", "007"], ["NaN", "8"], ["", "9"]])
    write(tmp_path / "score_z.csv.gz", [["message_id", "score"], *[[str(i), str(i / 997)] for i in range(5000)]])
    damaged = (tmp_path / "score_z.csv.gz").read_bytes()
    (tmp_path / "score_z.csv.gz").write_bytes(damaged[:len(damaged) // 2])
    rows, failed = read_score_files(spark, str(tmp_path))
    assert [(r.message_id, str(r.score), r.source_file) for r in rows.orderBy("message_id").collect()] == \
        [("007", "0.5", "y"), ("8", "nan", "y"), ("9", "None", "y")]
    problems = {os.path.basename(r.path): r.problem for r in failed.collect()}
    assert set(problems) == {"score_x.csv.gz", "score_z.csv.gz"}
    assert "'score'" in problems["score_x.csv.gz"] and "unreadable" in problems["score_z.csv.gz"]


def test_score_files_round_trip(spark, tmp_path):
    rows = [("f1", "1", 0.25), ("f1", "2", None), ("f2", "3", 1.0)]
    out = str(tmp_path / "scores")
    written = write_score_files(spark.createDataFrame(rows, "source_file string, message_id string, score double"),
                                out, str(tmp_path / "log"))
    assert {(r.source_file, r.rows) for r in written.collect()} == {("f1", 2), ("f2", 1)}
    assert sorted(os.listdir(out)) == ["score_f1.csv.gz", "score_f2.csv.gz"]
    back = read_score_files(spark, out)[0].select("source_file", "message_id", "score")
    assert {tuple(r) for r in back.collect()} == set(rows)
    assert {r.path for r in list_files(spark, out).collect()} == {"score_f1.csv.gz", "score_f2.csv.gz"}
