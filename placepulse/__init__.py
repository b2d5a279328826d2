"""placepulse: place-based sentiment analytics on Spark.

Geotagged posts are merged with their sentiment scores, typed, placed in
census blocks by a grid-partitioned point-in-polygon join, graded with a
confidence value, aggregated by time and nested area codes, checked for
representativeness against population and related to tract health
indicators.  Every step is a DataFrame-to-DataFrame function.
"""

__all__ = ["session"]
