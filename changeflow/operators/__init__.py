"""DataFrame operators: ordered running aggregates, log time, changelogs, as-of joins, upserts."""
