"""lakefeed: REST catalogues to typed lake tables, on Spark.

Landed responses of a paged listing and of one document per key are classified, unwrapped,
looked up, typed against a declared nested schema and published as whole-table refreshes. Every
operator is a function from DataFrames to a DataFrame; only JSON validity checks and HTTP calls run
in Python, in Arrow batches on the executors.
"""

__version__ = "0.1.0"
