"""Table configuration, layer runs and runnable jobs."""
