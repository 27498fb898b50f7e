"""Statistical models, fitted only on the features and aggregates that Spark computes from bars."""
