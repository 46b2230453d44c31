"""starlathe: PySpark jobs that turn raw listening and travel-arrival inputs into checked star schemas.

Subpackages:
    functions  -- column expressions (calendar parts, epoch decoding, keys, label cleaning)
    operators  -- DataFrame operators (dedup, upserts, ordered neighbours, top-k, checks, profiles)
    sources    -- readers and writers (tables, JSON/CSV/text files, Parquet sinks)
    plans      -- the table builders, reports and star-load jobs
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session", "schemas"]
