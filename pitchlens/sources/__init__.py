"""Table readers, raw extract parsing, and pitch history maintenance."""
