"""shelfscope: Spark jobs for a product catalog and its customer reviews.

The package profiles reviewers, audits missing values and broken references,
decodes the catalog's literal-text columns, builds rating and related-product
features, imputes gaps, learns title embeddings and category encodings, and
trains and selects rating models.  Every job is a composition of DataFrame
and Spark ML operations, so it runs unchanged from a laptop to a cluster.

Layout:

* ``sources``   - table schemas, loaders, CSV/JSON readers and sinks
* ``functions`` - column expressions (literal decoding, review parsing, hashing)
* ``operators`` - reusable DataFrame operators (quantiles, profiling, joins,
  graph edges, imputation, sampling, encoders, models, nearest neighbours)
* ``plans``     - the end-to-end jobs, each ``job(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
