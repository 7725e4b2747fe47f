"""DataFrame-to-DataFrame operators. None of them creates a session or collects rows."""
