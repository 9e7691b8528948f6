"""DataFrame-to-DataFrame operators over the canonical session table."""
