"""Join functions applied to a probe and its matched version."""
