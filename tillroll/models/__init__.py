"""The warehouse models: staging views, sales fact, dimensions and metrics mart."""
