"""Wire formats for API snapshots, flight messages, map records and change events."""
