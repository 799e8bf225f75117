"""Column expressions for month labels, localised numbers and published documents."""
