"""DataFrame-to-DataFrame transforms: silver typing, gold conformance, reports."""
