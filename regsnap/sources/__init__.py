"""Sources: the raw input tables and the zipped CSV archives inside them."""
