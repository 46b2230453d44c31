"""DataFrame operators shared by the jobs: deduplication, upserts, keys, ranking, checks and
profiles."""
