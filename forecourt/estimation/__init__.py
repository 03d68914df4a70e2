"""Sketches, samples and fitted models of the prices."""
