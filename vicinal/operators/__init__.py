"""Search and write operators, implemented as DataFrame transformations."""
