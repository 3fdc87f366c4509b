"""Column expressions: tokens, strict JSON fields, instants and binary codecs."""
