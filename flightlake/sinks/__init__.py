"""Output sinks. Writes are idempotent, so retrying after a crash does not duplicate rows."""
