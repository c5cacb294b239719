"""DataFrame -> DataFrame steps: numbering, seeds, replies, matching, accounts, summaries."""
