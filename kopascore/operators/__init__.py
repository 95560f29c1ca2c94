"""DataFrame-to-DataFrame building blocks of the risk scorer."""
