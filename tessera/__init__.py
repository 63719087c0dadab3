"""tessera: provenance-graph hunting and knowledge-graph question linking on Spark.

Every operator is a function from DataFrames to a DataFrame, so a caller can
compose them into one lazy plan that Catalyst optimises as a whole. Job
functions in :mod:`tessera.plans` read the input tables from a folder and
return the result of one named job.
"""

__all__ = ["session"]
