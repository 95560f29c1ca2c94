"""kopascore: customer credit-risk scoring on Spark DataFrames.

The library turns raw transaction feeds into per-customer predictors, derives
proxy labels where no outcome is recorded, trains and evaluates an
interpretable logistic model, and scores customers in batch or as a stream.

Layout:

* ``sources``   -- typed readers and writers for the transaction feeds, label
  decisions, scoring requests and the model registry.
* ``functions`` -- column-level helpers (missing values, wall-clock time
  parsing) and the distributed ordering machinery behind exact ranks and
  quantiles.
* ``operators`` -- DataFrame-to-DataFrame building blocks: features, labels,
  preparation, segmentation, model fitting, scoring, metrics and profiling.
* ``plans``     -- whole jobs over a folder of tables, one function per job,
  each taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming and incremental versions of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
