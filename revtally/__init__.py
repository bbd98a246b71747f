"""Review and corpus analytics as composable PySpark DataFrame jobs.

The package counts words in text corpora and review collections, ranks items
by their ratings per category, profiles and cleans review deliveries, and keeps
those results current from a review stream.  Every step is a lazy
``DataFrame -> DataFrame`` operator built from Spark SQL expressions; only the
sinks and the job functions in :mod:`revtally.plans` run actions.

Layout:

* :mod:`revtally.functions` - column expressions (text cleaning, dates, report
  formatting).
* :mod:`revtally.sources` - readers for tables, text files, JSON collections,
  the stop-word file and SQL views.
* :mod:`revtally.sinks` - tab-separated report writers and their read-back.
* :mod:`revtally.operators` - tokens, counts, ranking, rating statistics,
  data-quality steps, sketches, graph and similarity operators, models.
* :mod:`revtally.plans` - end-to-end jobs over a folder of tables.
* :mod:`revtally.streaming` - Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
