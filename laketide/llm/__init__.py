"""Training-data preparation: cleaning, deduplicating, screening and mixing a text corpus."""
