"""Column builders: change cells, event header and keys, JSON encoding, text normalization."""
