"""Pack tokenized documents into fixed-length training sequences."""
