"""Fixed settings shared by the index and the search jobs."""

# Number of hash buckets of the term-frequency hasher (2^20).
NUM_FEATURES = 1 << 20

# Seed of the MurmurHash3 x86_32 hasher used by Spark ML's HashingTF.
HASH_SEED = 42

# How many matches a search returns per request.
DEFAULT_K = 5

# Decimals a score is rounded to before it is ranked or compared with a threshold.
SCORE_DECIMALS = 6

# Cosine threshold above which two stored questions count as likely duplicates.
DUPLICATE_THRESHOLD = 0.8

# Number of heaviest terms each question is indexed under for tag-free search.
TOP_TERMS = 5

# Prefix of the question links shown beside each match.
DEFAULT_SITE = "https://qa.example.com"

# Whitespace characters that separate tokens and that tags are trimmed of:
# space, tab, LF, vertical tab, form feed and CR.
WHITESPACE = " \t\n\u000b\f\r"

# Largest number of rows a per-batch request table may have to be broadcast
# to every task; larger batches use a shuffle join instead.
MAX_BROADCAST_ROWS = 200_000

# Estimated memory that the request side of a search may take in every task.
# Larger batches are answered in slices of at most this size.
MAX_BROADCAST_BYTES = 64 << 20
