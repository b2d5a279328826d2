"""Plain-SQL statements of the placement job and of the jobs built on it.

These restate, without any grid or index, what the DataFrame jobs compute:
the national block table (Albers equal-area projection written out from its
published formulas, shoelace areas), a brute-force point-in-polygon test
(every block whose bounding box holds the point, even-odd crossings of a ray
to +x counted over all ring edges, points on an edge excluded), the
confidence grade, and the statistics, coverage and panel jobs on top.  Each
constant is one self-contained statement over the input tables registered as
views under their own names; they are independent checks of the jobs of the
same names.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def _query(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql")) as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


# Typed posts, as stated in type_posts.sql.
TYPED_POSTS = _query("type_posts")

# Census blocks with equal-area area and diameter: GRS80 ellipsoid, Albers conic with standard parallels
# 29.5 and 45.5 N, origin 23 N, central meridian 96 W; diameter uses the circle constant 3.14159.
NATIONAL_BLOCKS = """
albers_params AS (
    SELECT 6378137.0 AS a, 1 / 298.257222101 AS f, radians(29.5) AS p1, radians(45.5) AS p2,
           radians(23.0) AS p0, -96.0 AS lon0
),
albers_e AS (SELECT a, lon0, p0, p1, p2, 2 * f - f * f AS e2, sqrt(2 * f - f * f) AS e FROM albers_params),
albers_q AS (
    SELECT *,
           (1 - e2) * (sin(p0) / (1 - e2 * sin(p0) ^ 2) - ln((1 - e * sin(p0)) / (1 + e * sin(p0))) / (2 * e)) AS q0,
           (1 - e2) * (sin(p1) / (1 - e2 * sin(p1) ^ 2) - ln((1 - e * sin(p1)) / (1 + e * sin(p1))) / (2 * e)) AS q1,
           (1 - e2) * (sin(p2) / (1 - e2 * sin(p2) ^ 2) - ln((1 - e * sin(p2)) / (1 + e * sin(p2))) / (2 * e)) AS q2,
           cos(p1) / sqrt(1 - e2 * sin(p1) ^ 2) AS m1,
           cos(p2) / sqrt(1 - e2 * sin(p2) ^ 2) AS m2
    FROM albers_e
),
albers_n AS (SELECT *, (m1 * m1 - m2 * m2) / (q2 - q1) AS n FROM albers_q),
albers AS (
    SELECT a, lon0, e, e2, n, m1 * m1 + n * q1 AS c, a * sqrt(m1 * m1 + n * q1 - n * q0) / n AS rho0 FROM albers_n
),
block_rings AS (
    SELECT GEOID20, rings, generate_subscripts(rings, 1) AS k FROM census_blocks
),
vertices AS (
    SELECT GEOID20, k, generate_subscripts(rings[k], 1) AS i, rings[k] AS ring FROM block_rings
),
vertex_xy AS (
    SELECT v.GEOID20, v.k, v.i, v.ring[v.i].x AS lon, v.ring[v.i].y AS lat,
           al.a * sqrt(al.c - al.n * (1 - al.e2) * (sin(radians(v.ring[v.i].y)) / (1 - al.e2 * sin(radians(v.ring[v.i].y)) ^ 2)
               - ln((1 - al.e * sin(radians(v.ring[v.i].y))) / (1 + al.e * sin(radians(v.ring[v.i].y)))) / (2 * al.e))) / al.n AS rho,
           al.n * radians(v.ring[v.i].x - al.lon0) AS theta, al.rho0
    FROM vertices v, albers al
),
projected AS (
    SELECT GEOID20, k, i, lon, lat, rho * sin(theta) AS x, rho0 - rho * cos(theta) AS y FROM vertex_xy
),
shifted AS (
    SELECT GEOID20, k, i, x - first_value(x) OVER ring_w AS x, y - first_value(y) OVER ring_w AS y
    FROM projected WINDOW ring_w AS (PARTITION BY GEOID20, k ORDER BY i)
),
ring_area AS (
    SELECT GEOID20, k, abs(sum(px * y - x * py) / 2) AS area
    FROM (SELECT GEOID20, k, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py
          FROM shifted WINDOW w AS (PARTITION BY GEOID20, k ORDER BY i))
    WHERE px IS NOT NULL
    GROUP BY GEOID20, k
),
block_area AS (
    SELECT GEOID20, sum(CASE WHEN k = 1 THEN area ELSE -area END) AS block_area_m2 FROM ring_area GROUP BY GEOID20
),
block_bounds AS (
    SELECT GEOID20, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax FROM projected GROUP BY GEOID20
),
national AS (
    SELECT b.GEOID20, b.STATEFP20, b.COUNTYFP20, b.TRACTCE20, b.BLOCKCE20, a.block_area_m2,
           2 * sqrt(a.block_area_m2 / 3.14159) AS block_diameter_m, bb.xmin, bb.ymin, bb.xmax, bb.ymax, b.rings
    FROM census_blocks b JOIN block_area a ON a.GEOID20 = b.GEOID20 JOIN block_bounds bb ON bb.GEOID20 = b.GEOID20
)"""

# Point-in-polygon by brute force over bounding boxes, then the confidence grade of each match.
PLACED_POSTS = """
typed AS (""" + TYPED_POSTS + """),
""" + NATIONAL_BLOCKS.strip() + """,
edges AS (
    SELECT GEOID20, x1, y1, x2, y2 FROM (
        SELECT GEOID20, lag(lon) OVER w AS x1, lag(lat) OVER w AS y1, lon AS x2, lat AS y2
        FROM projected WINDOW w AS (PARTITION BY GEOID20, k ORDER BY i))
    WHERE x1 IS NOT NULL
),
points AS (SELECT DISTINCT longitude AS px, latitude AS py FROM typed),
candidates AS (
    SELECT p.px, p.py, b.GEOID20 FROM points p
    JOIN block_bounds b ON p.px BETWEEN b.xmin AND b.xmax AND p.py BETWEEN b.ymin AND b.ymax
),
ray_tests AS (
    SELECT c.px, c.py, c.GEOID20,
           sum(CASE WHEN (e.y1 > c.py) != (e.y2 > c.py)
                     AND c.px < (e.x2 - e.x1) * (c.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) = 0
                   AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM candidates c JOIN edges e ON e.GEOID20 = c.GEOID20
    GROUP BY c.px, c.py, c.GEOID20
),
inside AS (SELECT px, py, GEOID20 FROM ray_tests WHERE crossings % 2 = 1 AND NOT on_edge),
placed AS (
    SELECT t.message_id, t.latitude, t.longitude, t.score AS sentiment, t.date, t.year, t.month, t.gps,
           t.spatialerror, t.user_id, t.text, n.GEOID20, n.STATEFP20, n.COUNTYFP20, n.TRACTCE20, n.BLOCKCE20,
           n.block_area_m2, n.block_diameter_m,
           CASE WHEN t.gps THEN 1.0
                WHEN t.spatialerror < 50 THEN 1.0
                WHEN t.spatialerror < n.block_diameter_m / 2 THEN 0.8
                WHEN t.spatialerror < n.block_diameter_m THEN 0.5
                WHEN t.spatialerror < 2 * n.block_diameter_m THEN 0.3
                WHEN t.spatialerror < 1000 THEN 0.15
                ELSE 0.05 END AS confidence
    FROM typed t
    JOIN inside w ON w.px = t.longitude AND w.py = t.latitude
    JOIN national n ON n.GEOID20 = w.GEOID20
)"""

NATIONAL_BLOCK_TABLE = "WITH " + NATIONAL_BLOCKS.strip() + "\nSELECT * FROM national"

BLOCK_SUMMARY_BY_STATE = "WITH " + NATIONAL_BLOCKS.strip() + """
SELECT STATEFP20, count(*) AS blocks, count(DISTINCT COUNTYFP20) AS counties,
       count(DISTINCT substr(GEOID20, 1, 11)) AS tracts, sum(block_area_m2) AS area_m2,
       CAST(row_number() OVER (ORDER BY count(*) DESC, STATEFP20) AS INTEGER) AS rank
FROM national GROUP BY STATEFP20"""

SPATIAL_JOIN_CONFIDENCE = "WITH " + PLACED_POSTS.strip() + "\nSELECT * FROM placed"

SPATIAL_JOIN_LEFT = "WITH " + PLACED_POSTS.strip() + """
SELECT t.message_id, t.latitude, t.longitude, t.score AS sentiment, t.date, t.year, t.month, t.gps,
       t.spatialerror, t.user_id, t.text, NULL::VARCHAR AS GEOID20, NULL::VARCHAR AS STATEFP20,
       NULL::VARCHAR AS COUNTYFP20, NULL::VARCHAR AS TRACTCE20, NULL::VARCHAR AS BLOCKCE20,
       NULL::DOUBLE AS block_area_m2, NULL::DOUBLE AS block_diameter_m, NULL::DOUBLE AS confidence
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM inside w WHERE w.px = t.longitude AND w.py = t.latitude)
UNION ALL
SELECT * FROM placed"""

SPATIAL_MATCH_RATE = "WITH " + PLACED_POSTS.strip() + """,
left_rows AS (
    SELECT t.message_id, w.GEOID20, n.STATEFP20, n.COUNTYFP20
    FROM typed t LEFT JOIN inside w ON w.px = t.longitude AND w.py = t.latitude
    LEFT JOIN national n ON n.GEOID20 = w.GEOID20
)
SELECT count(*) AS total_posts, count(GEOID20) AS matched_posts,
       round(100.0 * count(GEOID20) / nullif(count(*), 0), 2) AS match_rate_pct,
       count(DISTINCT GEOID20) AS distinct_blocks, count(DISTINCT STATEFP20) AS distinct_states,
       count(DISTINCT STATEFP20 || COUNTYFP20) AS distinct_counties,
       count(DISTINCT message_id) FILTER (WHERE GEOID20 IS NOT NULL) AS distinct_message_ids
FROM left_rows"""


def _stats(keys: str, keyed: str) -> str:
    """Descriptive statistics with nearest-rank quantiles per group of placed posts.

    ``keyed`` selects the placed rows with their group columns (for example the day text).
    """
    qs = ", ".join(
        f"score_{int(q * 100)}q := vals[CAST(floor((len(vals) - 1) * {q} + 0.5) AS INTEGER) + 1]"
        for q in (0.1, 0.25, 0.5, 0.75, 0.9))
    return "WITH " + PLACED_POSTS.strip() + f""",
keyed AS ({keyed}),
grouped AS (
    SELECT {keys}, count(message_id) AS tweet_count, count(user_id) AS user_count,
           count(DISTINCT user_id) AS distinct_users, avg(sentiment) AS avg_score, max(sentiment) AS max_score,
           min(sentiment) AS min_score, stddev_samp(sentiment) AS std_score,
           list_sort(list(sentiment) FILTER (WHERE sentiment IS NOT NULL)) AS vals
    FROM keyed GROUP BY {keys}
)
SELECT {keys}, tweet_count, user_count, distinct_users, avg_score, max_score, min_score, std_score,
       CASE WHEN len(vals) > 0 THEN struct_pack({qs}) END AS q
FROM grouped"""


def _unpack(sql: str, keys: str) -> str:
    cols = ", ".join(f"q.score_{n}q AS score_{n}q" for n in (10, 25, 50, 75, 90))
    return (f"SELECT {keys}, tweet_count, user_count, distinct_users, avg_score, max_score, min_score, std_score, "
            f"{cols} FROM ({sql})")


BLOCK_DAY_STATS = _unpack(_stats("day, GEOID20", "SELECT *, strftime(date, '%Y-%m-%d') AS day FROM placed"),
                          "day, GEOID20")
BLOCK_MONTH_STATS = _unpack(_stats("year, month, GEOID20",
                                   "SELECT * REPLACE (strftime(date, '%Y-%m') AS month) FROM placed"),
                            "year, month, GEOID20")
BLOCK_YEAR_STATS = _unpack(_stats("year, GEOID20", "SELECT * FROM placed"), "year, GEOID20")

# Day-and-block statistics of posts whose text matches the keyword pattern (default '#flu|#heatwave').
KEYWORD_BLOCK_STATS = _unpack(_stats(
    "topic, day, GEOID20",
    "SELECT *, '#flu|#heatwave' AS topic, strftime(date, '%Y-%m-%d') AS day FROM placed "
    "WHERE regexp_matches(text, '#flu|#heatwave')"), "topic, day, GEOID20")

CONFIDENCE_THRESHOLD_SWEEP = "WITH " + PLACED_POSTS.strip() + """,
thresholds AS (SELECT unnest([0.05, 0.15, 0.3, 0.5, 0.8, 1.0]::DOUBLE[]) AS threshold)
SELECT t.threshold, count(p.confidence) AS posts,
       round(100.0 * count(p.confidence) / (SELECT count(*) FROM placed), 2) AS share_pct,
       count(DISTINCT p.GEOID20) AS blocks, avg(p.sentiment) AS mean_sentiment
FROM thresholds t LEFT JOIN placed p ON p.confidence >= t.threshold
GROUP BY t.threshold"""

SPATIAL_JOIN_INTERSECTS = "WITH " + PLACED_POSTS.strip() + """
SELECT t.message_id, t.latitude, t.longitude, t.score, t.date, t.gps, t.spatialerror, t.user_id,
       b.GEOID20, b.STATEFP20, b.COUNTYFP20, b.TRACTCE20, b.BLOCKCE20
FROM typed t
JOIN ray_tests r ON r.px = t.longitude AND r.py = t.latitude AND (r.crossings % 2 = 1 OR r.on_edge)
JOIN census_blocks b ON b.GEOID20 = r.GEOID20"""

CONFIDENCE_WEIGHTED_BLOCK_SENTIMENT = "WITH " + PLACED_POSTS.strip() + """
SELECT year, GEOID20, count(*) AS n_posts, sum(confidence) AS sum_confidence,
       sum(sentiment * confidence) / sum(confidence) AS weighted_mean, avg(sentiment) AS plain_mean,
       count(*) FILTER (WHERE confidence >= 0.8) AS high_confidence_posts
FROM placed WHERE sentiment IS NOT NULL GROUP BY year, GEOID20"""

CONFIDENCE_CLASS_COUNTS = "WITH " + PLACED_POSTS.strip() + """
SELECT confidence, count(*) AS posts, count(*) FILTER (WHERE gps) AS gps_posts,
       round(100.0 * count(*) / (SELECT count(*) FROM placed), 2) AS share_pct
FROM placed GROUP BY confidence"""

TOP_STATES_BY_POSTS = "WITH " + PLACED_POSTS.strip() + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, STATEFP20) AS INTEGER) AS rank, STATEFP20,
       count(*) AS posts, count(DISTINCT GEOID20) AS distinct_blocks
FROM placed GROUP BY STATEFP20 ORDER BY rank LIMIT 10"""

POSTS_BY_YEAR = "WITH " + PLACED_POSTS.strip() + """
SELECT year, count(*) AS posts, count(DISTINCT user_id) AS distinct_users, count(DISTINCT GEOID20) AS distinct_blocks,
       count(DISTINCT STATEFP20) AS distinct_states, avg(sentiment) AS mean_sentiment
FROM placed GROUP BY year"""

# Posts per block with population, and the coverage table on top (min_posts 20).
COVERAGE = "WITH " + PLACED_POSTS.strip() + """,
population AS (
    SELECT regexp_replace(GEO_ID, '^.*US', '') AS GEOID20, sum(CAST(trim(P1_001N) AS BIGINT)) AS population
    FROM block_population
    WHERE regexp_full_match(trim(P1_001N), '[+-]?[0-9]+') AND length(regexp_replace(GEO_ID, '^.*US', '')) = 15
    GROUP BY 1
),
posts_population AS (
    SELECT p.GEOID20, p.tweet_count, pop.population
    FROM (SELECT GEOID20, count(message_id) AS tweet_count FROM placed GROUP BY GEOID20) p
    LEFT JOIN population pop ON pop.GEOID20 = p.GEOID20
),
totals AS (SELECT sum(tweet_count) AS t, sum(population) AS p FROM posts_population),
coverage AS (
    SELECT GEOID20, tweet_count AS T_i, population AS P_i,
           CASE WHEN population > 0 THEN (tweet_count / t) / (population / p) END AS CR,
           CASE WHEN population > 0 AND tweet_count > 0 THEN log2((tweet_count / t) / (population / p)) END AS log2CR,
           CASE WHEN tweet_count < 20 OR population <= 0 THEN 1 ELSE 0 END AS mask_low_coverage
    FROM posts_population, totals
)"""

BLOCK_POSTS_POPULATION = COVERAGE + "\nSELECT GEOID20, tweet_count, population FROM posts_population"

COVERAGE_RATIO = COVERAGE + "\nSELECT * FROM coverage"

COVERAGE_PROFILE = COVERAGE + """
SELECT count(*) AS blocks, count(*) FILTER (WHERE mask_low_coverage = 1) AS low_coverage,
       count(*) FILTER (WHERE mask_low_coverage = 0) AS reportable, count(*) FILTER (WHERE P_i IS NULL) AS no_population,
       sum(T_i) AS total_posts, sum(P_i) AS total_population, min(CR) AS min_CR, max(CR) AS max_CR
FROM coverage"""

TOP_COVERAGE_BLOCKS = COVERAGE + """
SELECT CAST(row_number() OVER (ORDER BY CR DESC, GEOID20) AS INTEGER) AS rank, GEOID20, T_i, P_i, CR, log2CR,
       mask_low_coverage
FROM coverage WHERE CR IS NOT NULL ORDER BY rank LIMIT 5"""

REPORTABLE_COVERAGE_EXPORT = COVERAGE + "\nSELECT * FROM coverage WHERE mask_low_coverage = 0"

# Every block with its coverage and one of seven right-closed log2 coverage classes, counted per class.
COVERAGE_CLASS_FREQUENCY = COVERAGE + """,
classes AS (
    SELECT c.P_i, c.mask_low_coverage AS masked,
           CASE WHEN c.mask_low_coverage IS NULL OR c.mask_low_coverage = 1 OR c.log2CR IS NULL THEN NULL
                WHEN c.log2CR <= -2 THEN '<=0.25x' WHEN c.log2CR <= -1 THEN '0.25-0.5x'
                WHEN c.log2CR <= -0.5 THEN '0.5-0.71x' WHEN c.log2CR <= 0.5 THEN '0.71-1.41x'
                WHEN c.log2CR <= 1 THEN '1.41-2x' WHEN c.log2CR <= 2 THEN '2-4x' ELSE '>4x' END AS class
    FROM census_blocks b LEFT JOIN coverage c ON c.GEOID20 = b.GEOID20
)
SELECT coalesce(class, CASE WHEN masked = 1 THEN 'masked' ELSE 'no data' END) AS class,
       count(*) AS blocks, sum(P_i) AS population
FROM classes GROUP BY 1"""

POSTS_PER_CAPITA = COVERAGE + """
SELECT GEOID20, T_i, P_i, T_i / P_i AS posts_per_capita,
       row_number() OVER (ORDER BY T_i / P_i, GEOID20) AS rank, mask_low_coverage
FROM coverage WHERE P_i > 0"""

# Lorenz curve over reportable blocks ordered by posts per person (ties by block id), from the origin.
LORENZ = COVERAGE + """,
lorenz_base AS (SELECT GEOID20, T_i, P_i, T_i / P_i AS ratio FROM coverage WHERE P_i > 0 AND mask_low_coverage = 0),
lorenz_ranked AS (
    SELECT GEOID20, row_number() OVER w AS point, sum(P_i) OVER w AS cp, sum(T_i) OVER w AS ct
    FROM lorenz_base WINDOW w AS (ORDER BY ratio, GEOID20 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT 0 AS point, NULL::VARCHAR AS GEOID20, 0.0 AS cum_pop_share, 0.0 AS cum_tweet_share
    UNION ALL
    SELECT point, GEOID20, cp / (SELECT sum(P_i) FROM lorenz_base), ct / (SELECT sum(T_i) FROM lorenz_base)
    FROM lorenz_ranked
)"""

LORENZ_CURVE = LORENZ + "\nSELECT * FROM curve"

INEQUALITY_SUMMARY = LORENZ + """,
steps AS (
    SELECT cum_pop_share AS x, lag(cum_pop_share) OVER (ORDER BY point) AS lx,
           cum_tweet_share AS y, lag(cum_tweet_share) OVER (ORDER BY point) AS ly
    FROM curve
),
reportable AS (SELECT * FROM coverage WHERE P_i > 0 AND mask_low_coverage = 0)
SELECT (SELECT count(*) FROM coverage WHERE P_i > 0) AS n_blocks,
       (SELECT count(*) FROM reportable) AS n_reportable,
       (SELECT 1 - sum((x - lx) * (y + ly)) FROM steps WHERE lx IS NOT NULL) AS gini,
       (SELECT sum(P_i) FROM reportable) / (SELECT sum(P_i) FROM coverage WHERE P_i > 0) AS covered_pop_share,
       (SELECT quantile_cont(log2CR, 0.1) FROM reportable WHERE log2CR IS NOT NULL) AS p10,
       (SELECT quantile_cont(log2CR, 0.5) FROM reportable WHERE log2CR IS NOT NULL) AS p50,
       (SELECT quantile_cont(log2CR, 0.9) FROM reportable WHERE log2CR IS NOT NULL) AS p90"""

# Day -> block-year -> tract-year roll-up with post-weighted means (min_posts 20).
ROLLUP = "WITH " + PLACED_POSTS.strip() + """,
day_block AS (
    SELECT CAST(date AS DATE) AS day, GEOID20, count(message_id) AS t, avg(sentiment) AS s FROM placed GROUP BY 1, 2
),
block_year AS (
    SELECT CAST(year(day) AS INTEGER) AS year, GEOID20 AS GEOID20_block, sum(t) AS tweets_year_block,
           sum(t * s) FILTER (WHERE s IS NOT NULL) / nullif(sum(t) FILTER (WHERE s IS NOT NULL), 0) AS sent_mean_year_block,
           CASE WHEN sum(t) < 20 THEN 1 ELSE 0 END AS mask_lowcov_block
    FROM day_block GROUP BY 1, 2
),
tract_year AS (
    SELECT year, substr(GEOID20_block, 1, 11) AS GEOID20_tract, sum(tweets_year_block) AS tweets_year_tract,
           sum(tweets_year_block * sent_mean_year_block) FILTER (WHERE sent_mean_year_block IS NOT NULL)
               / nullif(sum(tweets_year_block) FILTER (WHERE sent_mean_year_block IS NOT NULL), 0) AS sent_mean_year_tract,
           CASE WHEN sum(tweets_year_block) < 20 THEN 1 ELSE 0 END AS mask_low_coverage
    FROM block_year GROUP BY 1, 2
)"""

BLOCK_YEAR_SENTIMENT = ROLLUP + "\nSELECT * FROM block_year"

TRACT_YEAR_SENTIMENT_ALL_MASKED = ROLLUP + """
SELECT year, substr(GEOID20_block, 1, 11) AS GEOID20_tract,
       sum(tweets_year_block * sent_mean_year_block) FILTER (WHERE sent_mean_year_block IS NOT NULL)
           / nullif(sum(tweets_year_block) FILTER (WHERE sent_mean_year_block IS NOT NULL), 0) AS sent_mean,
       sum(tweets_year_block) AS n_tweets, count(*) AS n_blocks, min(mask_lowcov_block) AS mask_low_coverage
FROM block_year GROUP BY 1, 2"""

TRACT_COVERAGE_PROFILE = ROLLUP + """
SELECT year, count(*) AS tracts, count(*) FILTER (WHERE mask_low_coverage = 0) AS reportable,
       count(*) FILTER (WHERE mask_low_coverage = 1) AS masked,
       coalesce(sum(tweets_year_tract) FILTER (WHERE mask_low_coverage = 0), 0) AS posts_reportable,
       sum(tweets_year_tract) AS posts_total
FROM tract_year GROUP BY year"""

# Health releases as stated in health_release_table.sql.
HEALTH_RELEASES = _query("health_release_table")

TRACT_HEALTH_JOIN = ROLLUP + """,
releases AS (""" + HEALTH_RELEASES + """)
SELECT t.year, t.GEOID20_tract, t.tweets_year_tract, t.sent_mean_year_tract, t.mask_low_coverage,
       h.pop, h.mhlth, h.mammouse, h.release_year
FROM tract_year t JOIN releases h ON h.release_year = t.year AND h.GEOID20_tract = t.GEOID20_tract"""

PANEL_YEARS_OVERLAP = ROLLUP + """,
releases AS (""" + HEALTH_RELEASES + """),
both_years AS (SELECT year FROM tract_year INTERSECT SELECT release_year FROM releases)
SELECT y.year,
       (SELECT count(DISTINCT GEOID20_tract) FROM tract_year t WHERE t.year = y.year) AS sentiment_tracts,
       (SELECT count(DISTINCT GEOID20_tract) FROM releases h WHERE h.release_year = y.year) AS health_tracts,
       (SELECT count(DISTINCT t.GEOID20_tract) FROM tract_year t
         JOIN releases h ON h.release_year = t.year AND h.GEOID20_tract = t.GEOID20_tract
         WHERE t.year = y.year) AS joined_tracts
FROM both_years y"""

TRACT_YEAR_SENTIMENT = ROLLUP + "\nSELECT * FROM tract_year"

def _correlations(name: str, source: str, y: str) -> str:
    """Per year: N, Pearson, population-weighted Pearson and both on average ranks, of x against ``y``."""
    def nan_null(e):
        return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"

    def weighted(a, b, ma, mb):
        num = f"sum(w * ({a} - {ma}) * ({b} - {mb}))"
        den = f"sum(w * ({a} - {ma}) ^ 2) * sum(w * ({b} - {mb}) ^ 2)"
        return f"CASE WHEN {den} > 0 THEN {num} / sqrt({den}) END"

    return f"""
{name}_ranked AS (
    SELECT year, x, {y} AS y, w,
           rank() OVER (PARTITION BY year ORDER BY x) + (count(*) OVER (PARTITION BY year, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY year ORDER BY {y}) + (count(*) OVER (PARTITION BY year, {y}) - 1) / 2.0 AS ry
    FROM {source}
),
{name}_means AS (
    SELECT year, count(*) AS n, {nan_null("corr(x, y)")} AS r, {nan_null("corr(rx, ry)")} AS s,
           sum(w * x) / nullif(sum(w), 0) AS mx, sum(w * y) / nullif(sum(w), 0) AS my,
           sum(w * rx) / nullif(sum(w), 0) AS mrx, sum(w * ry) / nullif(sum(w), 0) AS mry
    FROM {name}_ranked GROUP BY year
),
{name} AS (
    SELECT m.year, m.n, m.r, m.s, {weighted("k.x", "k.y", "m.mx", "m.my")} AS rw,
           {weighted("k.rx", "k.ry", "m.mrx", "m.mry")} AS sw
    FROM {name}_ranked k JOIN {name}_means m ON m.year = k.year
    GROUP BY m.year, m.n, m.r, m.s, m.mx, m.my, m.mrx, m.mry
)"""


SENTIMENT_HEALTH_CORRELATION = ROLLUP + """,
releases AS (""" + HEALTH_RELEASES + """),
corr_rows AS (
    SELECT t.year, t.sent_mean_year_tract AS x, h.mhlth, h.mammouse, CAST(h.pop AS DOUBLE) AS w
    FROM tract_year t JOIN releases h ON h.release_year = t.year AND h.GEOID20_tract = t.GEOID20_tract
    WHERE t.mask_low_coverage = 0 AND h.pop IS NOT NULL AND h.mhlth IS NOT NULL AND t.sent_mean_year_tract IS NOT NULL
),
disc_rows AS (SELECT * FROM corr_rows WHERE mammouse IS NOT NULL),""" + _correlations("main", "corr_rows", "mhlth") + "," \
    + _correlations("disc", "disc_rows", "mammouse") + """
SELECT m.year, m.n AS N, m.r AS pearson, m.rw AS pearson_w, m.s AS spearman, m.sw AS spearman_w,
       coalesce(d.n, 0) AS N_disc, d.r AS pearson_disc, d.rw AS pearson_w_disc, d.s AS spearman_disc,
       d.sw AS spearman_w_disc
FROM main m LEFT JOIN disc d ON d.year = m.year"""

# One month of placed posts (default October 2020).
SPATIAL_JOIN_MONTH = "WITH " + PLACED_POSTS.strip() + "\nSELECT * FROM placed WHERE year = 2020 AND month = 10"

COVERAGE_MAP_CLASSES = COVERAGE + """
SELECT b.GEOID20, c.T_i, c.P_i, CASE WHEN c.mask_low_coverage = 0 THEN c.log2CR END AS log2CR_shown,
       CASE WHEN c.mask_low_coverage IS NULL OR c.mask_low_coverage = 1 OR c.log2CR IS NULL THEN NULL
            WHEN c.log2CR <= -2 THEN '<=0.25x' WHEN c.log2CR <= -1 THEN '0.25-0.5x'
            WHEN c.log2CR <= -0.5 THEN '0.5-0.71x' WHEN c.log2CR <= 0.5 THEN '0.71-1.41x'
            WHEN c.log2CR <= 1 THEN '1.41-2x' WHEN c.log2CR <= 2 THEN '2-4x' ELSE '>4x' END AS class,
       c.mask_low_coverage AS masked
FROM census_blocks b LEFT JOIN coverage c ON c.GEOID20 = b.GEOID20"""

SPATIAL_SQL = {
    "national_block_table": NATIONAL_BLOCK_TABLE,
    "block_summary_by_state": BLOCK_SUMMARY_BY_STATE,
    "block_day_stats": BLOCK_DAY_STATS,
    "block_month_stats": BLOCK_MONTH_STATS,
    "block_year_stats": BLOCK_YEAR_STATS,
    "confidence_weighted_block_sentiment": CONFIDENCE_WEIGHTED_BLOCK_SENTIMENT,
    "confidence_class_counts": CONFIDENCE_CLASS_COUNTS,
    "top_states_by_posts": TOP_STATES_BY_POSTS,
    "posts_by_year": POSTS_BY_YEAR,
    "block_posts_population": BLOCK_POSTS_POPULATION,
    "coverage_ratio": COVERAGE_RATIO,
    "coverage_profile": COVERAGE_PROFILE,
    "posts_per_capita": POSTS_PER_CAPITA,
    "top_coverage_blocks": TOP_COVERAGE_BLOCKS,
    "reportable_coverage_export": REPORTABLE_COVERAGE_EXPORT,
    "coverage_class_frequency": COVERAGE_CLASS_FREQUENCY,
    "keyword_block_stats": KEYWORD_BLOCK_STATS,
    "confidence_threshold_sweep": CONFIDENCE_THRESHOLD_SWEEP,
    "tract_year_sentiment_all_masked": TRACT_YEAR_SENTIMENT_ALL_MASKED,
    "tract_coverage_profile": TRACT_COVERAGE_PROFILE,
    "tract_health_join": TRACT_HEALTH_JOIN,
    "panel_years_overlap": PANEL_YEARS_OVERLAP,
    "sentiment_health_correlation": SENTIMENT_HEALTH_CORRELATION,
    "coverage_map_classes": COVERAGE_MAP_CLASSES,
    "lorenz_curve": LORENZ_CURVE,
    "inequality_summary": INEQUALITY_SUMMARY,
    "block_year_sentiment": BLOCK_YEAR_SENTIMENT,
    "tract_year_sentiment": TRACT_YEAR_SENTIMENT,
}
