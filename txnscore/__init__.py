"""Fraud scoring of payment transactions on Spark.

The package profiles, cleans and joins the transaction and identity tables,
encodes their features, trains class-weighted gradient-boosted trees, and
applies one saved scoring pipeline to tables and to JSON message streams.

Layout:

* ``sources``   - tables, CSV files, message topics and catalog tables.
* ``functions`` - column expressions: hashing, JSON messages, vectors.
* ``operators`` - DataFrame to DataFrame steps: profiling, preparation,
  encoding, trees, evaluation, validation and the saved pipeline.
* ``plans``     - end-to-end jobs and reports built from the operators.
* ``streaming`` - micro-batch runners and the stream scoring job.
"""

KEY = "TransactionID"
LABEL = "isFraud"

__all__ = ["KEY", "LABEL"]
