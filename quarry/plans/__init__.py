"""Jobs over the input tables: one function per published result."""
