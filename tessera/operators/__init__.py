"""Reusable operators composed from DataFrame primitives: checked dimension joins, rule
quarantine, duplicate detection, distributed prefix maxima, idempotent keyed loads,
lineage cuts and graph algorithms."""
