"""Current and historical table state, and audits of row-level change history."""
