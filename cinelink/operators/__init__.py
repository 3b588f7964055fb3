"""DataFrame operators: filters, per-key deduplication, top-k, rankings and the title linkage."""
