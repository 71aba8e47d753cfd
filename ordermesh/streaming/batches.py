"""How much one micro-batch of a file stream takes."""

#: Bytes of files; enough to keep a cluster busy, and small files share a batch.
BYTES_PER_BATCH = 64 * 1024**3
