"""DataFrame-to-DataFrame building blocks of the flow jobs."""
