"""End-to-end jobs: the three refresh stages, the report pack and incremental loads."""
