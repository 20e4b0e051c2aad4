"""Landing sources, layer storage and bronze ingestion."""
