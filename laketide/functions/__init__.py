"""Column functions: message codecs, date and number parsing."""
