"""paysift: payment-fraud analytics on Spark DataFrames.

Loads and validates transaction exports, derives account and transaction
features, profiles the data, samples and splits it for training, trains and
evaluates Spark ML classifiers, keeps a model registry with a champion, and
scores transactions in batch or as a stream.

Layout:
    sources/    reading tables, landing CSV lines and JSON scoring requests
    functions/  column expressions and reusable distributed building blocks
    operators/  DataFrame -> DataFrame operators
    plans/      named queries: (spark, data_dir) -> DataFrame, plus reference SQL
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
