"""Operators for preparing language-model training text: sharding, near and
exact duplicate removal, benchmark decontamination, token counts, source
mixing, quality scoring and language identification."""
