"""Sources and sinks: typed loading, CSV export, snapshots and attachments."""
