"""Operations on large text corpora: cleaning, deduplication, mixing, packing and token files."""
