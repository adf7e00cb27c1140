"""Relational building blocks: latest-by-key tables, re-keying, lookups by
key, as-of-arrival joins, checked broadcasts, skew-safe numbering and counts."""
