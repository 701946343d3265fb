"""Writers: zones, quoted CSV, keyed query tables, upserts and append-only facts."""
