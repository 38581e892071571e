"""Table access, declared schemas, typed loading, profiles, landing history and file readers."""
