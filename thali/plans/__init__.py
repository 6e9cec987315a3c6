"""Multi-step jobs: the star build, incremental merges and report bundles."""
