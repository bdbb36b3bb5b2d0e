"""Storage, training, scoring and ranking for the neural recommender on Spark."""
