"""Column-level building blocks: payload JSON, time buckets, tokens and the
sentiment scorer."""
