"""Column functions: text codecs, JSON payload decoding, word and permutation helpers."""
