"""DataFrame-in, DataFrame-out logistics jobs."""
