"""tastegrid: a location-aware, content-based restaurant recommender on Spark.

The library places restaurants on a city grid, encodes their attributes as
binary feature vectors, builds user preference profiles from positive ratings,
ranks each user's best matches with a penalty for crowded grid cells, and
measures recall on a holdout set.  Every step is a DataFrame transformation so
Catalyst plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
