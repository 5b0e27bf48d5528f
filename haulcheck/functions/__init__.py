"""Column expressions: flags, ciphers, text cleaning and UTC time arithmetic."""
