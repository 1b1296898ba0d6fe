"""DataFrame -> DataFrame operators of the batch, stream and dashboard jobs."""
