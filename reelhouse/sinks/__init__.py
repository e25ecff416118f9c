"""Table writers: file layout, success markers and crash-recoverable updates."""
