"""Multi-step runs: star refresh, incremental merges, storage layout, export, views."""
