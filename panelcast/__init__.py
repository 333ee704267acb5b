"""panelcast: forecasting and classification over tables and keyed time series on Spark.

The library turns the classic single-machine modelling routine -- load a table,
clean it, scale and encode it, cut it into sliding windows, split it, rebalance
it, fit a model, score it, map predictions back to original units and evaluate
them -- into DataFrame jobs that run over many keyed series at once.

Subpackages
-----------
sources    declared-schema readers, cleaning ingest jobs and sinks
functions  column expressions (NaN handling, parsing, arrays, bands, hashes)
operators  DataFrame operators: ordering, windows, splits, scaling, encoding,
           metrics, rebalancing and least squares
models     data-parallel neural network training and scoring
plans      end-to-end jobs over the stored tables
streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
