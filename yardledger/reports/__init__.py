"""Reports on the synced tables and yard events, implemented as DataFrame transformations."""
