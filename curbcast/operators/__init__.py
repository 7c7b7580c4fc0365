"""DataFrame-to-DataFrame building blocks of the parking pipelines."""
