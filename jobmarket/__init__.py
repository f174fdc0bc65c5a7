"""jobmarket: a Spark-native labour-market analytics library.

Raw job-search responses are landed, parsed against a declared schema,
flattened to one row per posting, deduplicated, enriched with skills,
experience and education extracted from free text, and upserted into a
keyed posting table.  Aggregate reports (skill demand, experience ranges,
salaries by place, rankings, headline figures) are computed from that table.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
