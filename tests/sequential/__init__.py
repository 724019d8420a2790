"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""
