"""The deployable order and customer jobs, assembled from flows."""
