"""DataFrame transformations for updates, profiles, contacts and logs, shared by batch and streaming jobs."""
