"""Scoring and data-parallel training of dense and convolutional networks.

Samples stay on the executors. The driver sends only parameters and collects only aggregated sums.
"""
