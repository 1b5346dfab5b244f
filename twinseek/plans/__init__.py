"""End-to-end plans: building, storing and updating the index, searching it,
and storing and presenting results."""
