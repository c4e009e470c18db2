"""DataFrame -> DataFrame steps of the recommender."""
