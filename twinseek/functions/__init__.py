"""Column expressions: text cleaning, tags, hashing, vector math, formats, HTML."""
