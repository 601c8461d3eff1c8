"""The trip feed: sources, message decoding, live pricing, publishing and audits."""
