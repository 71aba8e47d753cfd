"""Spark analytics for a food-delivery marketplace.

Raw orders, delivery status logs, ad interactions, app sessions, driver
incentives and support tickets become cleaned detail views, entity profiles
and team reports, with data-quality checks that run as Spark jobs.

Layout:

* ``ordermesh.sources``   -- declared raw schemas, validated reads, table store
* ``ordermesh.functions`` -- reusable Column expressions (time boundaries,
  subtotal labels, complaint histograms, null-key joins)
* ``ordermesh.operators`` -- the models, as ``DataFrame -> DataFrame`` functions
* ``ordermesh.plans``     -- jobs over a source folder, full and single builds
* ``ordermesh.streaming`` -- incremental versions of three models
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
