"""Candidate-to-job matching and model monitoring on Spark DataFrames.

The package turns raw hiring records into a labelled training table, builds
TF-IDF, skill and categorical features, trains a class-balanced logistic
regression with MLlib, scores and ranks candidates, attaches real hiring
outcomes to logged scores and reports data drift, concept drift and service
metrics over time windows, in batch or with Structured Streaming.

Sub-packages:

* ``sources``   - explicit table schemas, readers and writers (Parquet, CSV,
  keyed JSON, model bundles, append-only logs).
* ``functions`` - column expressions shared by the operators (text cleaning,
  tokenisation, skill matching, time buckets) and the fixed word lists.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs that read the tables of a data folder.
* ``streaming`` - the incremental forms of scoring, feedback, drift and
  telemetry counts.
"""

__version__ = "0.1.0"
