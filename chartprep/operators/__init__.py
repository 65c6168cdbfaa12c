"""DataFrame operators: each takes and returns a DataFrame and runs as ordinary Spark plans."""
