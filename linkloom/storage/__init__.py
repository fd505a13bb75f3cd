"""Output storage: text sinks, restartable stages and persisted tables."""
