"""DataFrame -> DataFrame building blocks: numbering, ranks and percentiles, ordered scans, profiles and lookup joins."""
