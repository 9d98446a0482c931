"""Retail revenue forecasting and price optimisation on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions (dates, calendar features, prices, error metrics).
* ``sources``: file readers and writers, explicit schemas, temporary storage, upserts.
* ``operators``: ``DataFrame -> DataFrame`` transformations (joins, panels, outliers, imputation, pricing).
* ``models``: the seasonal price curve, the boosted revenue model and the linear baseline.
* ``plans`` and ``streaming``: jobs that read input directories and write tables.
* ``queries``: predefined reports over a directory of input tables.
"""

__version__ = "0.1.0"
