"""Raw schemas, scans, ledger loaders and sinks."""
