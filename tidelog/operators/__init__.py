"""DataFrame -> DataFrame operators over message-log records."""
