"""Text corpus preprocessing for language models: filtering, deduplication, scrubbing, mixing and tokenization.

The rest of the library does not depend on this package. See README.md in this directory for details.
"""
