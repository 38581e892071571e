"""Relational building blocks: as-of interval lookup, substring keys, global ranking, tree flattening."""
