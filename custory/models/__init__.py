"""Models trained on the update history and on staff verdicts."""
