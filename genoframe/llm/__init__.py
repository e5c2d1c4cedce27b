"""Training-data operators: de-duplication, filtering, mixing, tokenisation and vector search."""
