"""Column expressions: tokenizer, geohash, key hash and tolerant parsers. All run in the JVM."""
