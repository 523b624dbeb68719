"""foodflow: surplus-food redistribution analytics on Spark.

Providers list surplus food, receivers claim it. The package loads and
validates the four tables, answers the analysis catalogue, profiles and
filters tables, applies listing changes in batches or as a stream, and keeps
every step distributed.
"""

__version__ = "0.2.0"
