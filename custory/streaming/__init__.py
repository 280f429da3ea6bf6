"""Restartable Structured Streaming jobs. They use no watermarks, so late records are always processed."""
