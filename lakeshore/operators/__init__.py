"""DataFrame -> DataFrame building blocks: cleaning, ingest, merges, profiles, queries."""
