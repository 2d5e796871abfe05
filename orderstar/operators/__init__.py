"""DataFrame -> DataFrame operators of the order warehouse."""
