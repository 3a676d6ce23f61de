"""Column expressions: payload decoding and encoding, message text, binary layouts."""
