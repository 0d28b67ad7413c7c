"""Column expressions: byte handling, key hashes, JSON and Avro codecs."""
