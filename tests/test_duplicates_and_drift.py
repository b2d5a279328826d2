"""Repeated posts, drift of recomputed scores and sentiment weighted by residents, on small rows made up for the tests."""

from placepulse.operators.merge import one_row_per_post
from placepulse.operators.quality import drift
from placepulse.plans.panel import state_means
from placepulse.sources.tables import POST_COLUMNS


def test_one_row_per_post_keeps_the_first_file_and_reports_conflicts(spark):
    schema = ", ".join(f"{c} string" for c in POST_COLUMNS)
    row = lambda key, text, file, user="u": (key, user, "d", text, "1", "2", "t", None, file)
    posts = spark.createDataFrame([row("a", "x", "f2"), row("a", "y", "f1"), row("a", None, "f1"), row("b", "", "f1"), row("b", "", "f1"),
                                   row("c", None, "f1"), row("c", "", "f2")], schema)
    got = {r.message_id: (r.text, r.source_file, r.copies, r.files, r.conflicting) for r in one_row_per_post(posts).collect()}
    assert got == {"a": (None, "f1", 3, 2, True), "b": ("", "f1", 2, 1, False), "c": (None, "f1", 2, 2, True)}


def test_drift_has_exact_medians_per_model_and_year(spark):
    original = spark.createDataFrame([(str(i), s, "2015_x") for i, s in enumerate([0.5, 0.5, 0.5, 0.5, 0.0])] + [("0", 0.0, "2016_x")],
                                     "message_id string, score double, source_file string")
    again = spark.createDataFrame([(str(i), s, "2015_x", None) for i, s in enumerate([0.5, 0.5, 0.75, 1.0, 0.5])] + [("0", 1.0, "2016_x", "m")],
                                  "message_id string, score double, source_file string, model string")
    got = {(r.model, r.year): (r.pairs, r.pct_pairs, r.mean_pct_diff, r.median_pct_diff, r.max_pct_diff) for r in drift(original, again).collect()}
    assert got == {(None, 2015): (5, 4, 37.5, 25.0, 100.0), ("m", 2016): (1, 0, None, None, None)}


def test_state_means_weigh_by_posts_and_by_residents(spark):
    tracts = spark.createDataFrame([(2020, "01000000001", 30, 0.2, 0), (2020, "01000000002", 10, 0.6, 0), (2020, "01000000003", 50, 0.9, 0),
                                    (2020, "01000000004", 5, 0.9, 1)],
                                   "year int, GEOID20_tract string, tweets_year_tract long, sent_mean_year_tract double, mask_low_coverage int")
    people = spark.createDataFrame([("010000000010001", 10), ("010000000020001", 20), ("010000000020002", 10), ("010000000030001", 0),
                                    ("010000000040001", 40)], "GEOID20 string, population long")
    row, = state_means(tracts, people).collect()
    assert (row.tracts, row.posts, row.covered_pop_share) == (2, 40, 0.5)
    assert abs(row.post_weighted - 0.3) < 1e-12 and abs(row.population_weighted - 0.5) < 1e-12
