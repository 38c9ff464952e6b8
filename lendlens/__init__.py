"""Consumer-credit risk analytics on Spark.

The package cleans and profiles borrower extracts, derives risk features,
reports default rates, scores and tiers a portfolio, measures classifiers,
builds survival curves and collections economics, and keeps servicing
tables current from a repayment feed.  Every operator is a DataFrame
transformation; nothing collects borrower rows to the driver.

Layout:

* ``sources``   -- readers and writers for extracts, servicing tables and stages
* ``functions`` -- column expressions (bands, scorecard, rounding helpers)
* ``operators`` -- DataFrame operators (cleaning, ranking, metrics, survival, ...)
* ``plans``     -- runnable queries and jobs over a folder of tables
* ``streaming`` -- Structured Streaming jobs over arriving extracts and feeds
"""

__version__ = "0.1.0"
