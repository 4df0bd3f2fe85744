"""Column functions: null tokens, text repair, parsing, labels."""
