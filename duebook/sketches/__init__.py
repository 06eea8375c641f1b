"""Approximate aggregations using small, mergeable sketches. Only the sketch is shuffled, regardless of group size."""
