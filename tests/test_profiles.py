"""Archive profiles, and numbers at the size of a full archive, on rows built here."""

import zipfile
from io import BytesIO

import pytest

from placepulse.operators.correlation import sample_per_group
from placepulse.operators.coverage import inequality_summary
from placepulse.plans.profiles import accounts, archive_states, late_posts
from placepulse.sources.tsv import _tsv_field


def test_late_posts(spark):
    rows = [("2020-01-01 05:00:00", "2020_01_01_06_00"), ("2020-01-01 03:00:00", "2020_01_01_06_00"),
            ("2020-01-01 06:10:00", "2020_01_01_06_00"), (None, "2021_01_01_06_00"), ("2020-01-01 00:00:00", "unnamed")]
    found = {r.year: tuple(r[1:]) for r in late_posts(spark.createDataFrame(rows, "date string, source_file string")).collect()}
    assert found[2020] == (3, 0, 2, pytest.approx(200 / 3), 3600, 10800, 10800, 10800)
    assert found[2021] == (1, 1, 0, None, None, None, None, None)
    assert found[None][:3] == (4, 1, 2)


def test_accounts(spark):
    rows = [("bot", "b", 1.0, 1.0)] * 3 + [("bot", "a", 2.0, 1.0)] * 3 + [("u", "a", 1.0, 1.0), (None, "a", 1.0, 1.0)]
    found = {r.user_id: tuple(r[1:]) for r in accounts(spark.createDataFrame(
        rows, "user_id string, GEOID20 string, latitude double, longitude double")).collect()}
    assert found == {"bot": (6, 2, 2, 0.75, "a", 0.6), "u": (1, 1, 1, 0.125, "a", 0.2)}


def test_damaged_archive_is_reported(spark):
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("x.shp", b"made up " * 500)
        archive.writestr("x.dbf", b"made up " * 500)
    data = bytearray(buffer.getvalue())
    data[36:60] = b"\xff" * 24  # damage inside the compressed bytes
    rows = archive_states(spark.createDataFrame([("a.zip", bytes(data)), ("b.zip", b"")], "path string, content binary")).collect()
    assert {(r.path, r.status, r.blocks) for r in rows} == {("a.zip", "broken", 0), ("b.zip", "broken", 0)}
    assert all(r.error for r in rows)


def test_gini_of_a_full_archive(spark):
    rows = [(str(i), 10**6 * (i + 1), 10**11, 1.0, 0.0, 0) for i in range(40)]
    table = spark.createDataFrame(rows, "GEOID20 string, P_i long, T_i long, CR double, log2CR double, mask_low_coverage int")
    assert 0 < abs(inequality_summary(table).first().gini) < 1


def test_sample_ignores_last_digits(spark):
    rows = [(2020, str(i % 30), 0.1 * i) for i in range(60)]
    shifted = [(y, t, x + 1e-13) for y, t, x in rows]
    take = lambda r: sorted((x.tract, round(x.v, 6)) for x in sample_per_group(
        spark.createDataFrame(r, "year int, tract string, v double"), 20, 1).collect())
    assert take(rows) == take(shifted) and len(take(rows)) == 20


def test_written_values_can_be_told_apart():
    assert [_tsv_field(v) for v in (None, float("nan"), 0.5, "a\tb")] == ["", "NaN", "0.5", '"a\tb"']
