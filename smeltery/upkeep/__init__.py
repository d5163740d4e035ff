"""Table maintenance without full rebuilds: merges, incremental refreshes and data repairs."""
