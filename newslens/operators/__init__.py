"""DataFrame -> DataFrame transforms, usable on tables and (where stateless) on streams."""
