"""Column -> Column building blocks: parsing, codes, flags, normalisers, keyed draws and caller-function wrappers."""
