"""clickscope: clickstream and ad-traffic analytics on Apache Spark.

Batch jobs profile user sessions, sample them by hour, rank categories and
their sessions, measure page-to-page conversion and find each area's most
clicked products. A Structured Streaming job counts ad clicks, blacklists
abusive users as they appear and keeps regional totals, leaderboards and
per-minute trends. Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions.
"""

__version__ = "0.1.0"
