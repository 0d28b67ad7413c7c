"""Readers and writers: table archives, JSON-lines file logs and topics."""
