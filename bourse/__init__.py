"""bourse: market time-series analytics on Spark.

Daily, minute and tick price data of an equity market with industry boards are
cleaned, turned into features, labelled, modelled and ranked as Spark jobs.
The subpackages are:

* ``sources``   -- explicit schemas and readers of the feeds;
* ``functions`` -- column expressions shared by the jobs (names, numbers, labels);
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, windows,
  scaling, splits, metrics, bars, membership);
* ``plans``     -- the jobs themselves, each a function ``(spark, base_dir)``;
* ``streaming`` -- Structured Streaming jobs over the trade and bar feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
