"""DataFrame -> DataFrame operators: translation, compaction, merges and diagnostics."""
