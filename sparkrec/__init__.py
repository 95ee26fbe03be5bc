"""sparkrec: recommender and model-run analytics as lazy Spark DataFrame operators.

The package turns rating events and an item catalogue into training samples with
per-user history features, splits and samples them reproducibly, learns and
searches item embeddings, encodes features for ranking models, trains and scores
models with MLlib, evaluates predictions and monitors training runs.

Layout:

* ``sources``    typed readers and writers (Parquet tables, CSV exports, upload lines)
* ``functions``  Column -> Column helpers (titles, hashing, vector arithmetic)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs of the form ``job(spark, root, ...) -> DataFrame``
* ``streaming``  Structured Streaming jobs (upload ingest, request scoring)
"""

__version__ = "0.1.0"
