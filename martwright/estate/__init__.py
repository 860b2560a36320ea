"""Real-estate analytics over owners, properties, deals and listed prices."""
