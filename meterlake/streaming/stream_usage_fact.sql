-- However it was batched, the stream ends with the rows of the full build.
SELECT * FROM build_usage_fact
