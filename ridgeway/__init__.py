"""ridgeway: supervised-learning jobs for large tables, written as Spark DataFrame plans.

Two problems are covered end to end:

* card fraud: clean card payments, standardise the amount, rebalance the classes,
  fit logistic models (library optimisers or plain full-batch gradient descent) and
  report classification metrics;
* taxi trip duration: parse and clean trips, derive calendar and great-circle
  features, fence outliers with exact or sketched quartiles, grow regression trees
  (binned, or exact over every distinct threshold), cross-validate and score requests.

Sub-packages:

``sources``    reading tables and raw CSV text, writing predictions
``functions``  column expressions (calendar, haversine, sigmoid, seeded uniforms)
``operators``  DataFrame-in, DataFrame-out building blocks (cleaning, quantiles,
               sampling, logistic fits, trees, metrics, tuning)
``plans``      the named jobs, each a function of (spark, data folder)
``streaming``  the same jobs over arriving data, restartable from a checkpoint
"""

__version__ = "0.1.0"
