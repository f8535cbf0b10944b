"""Detect and redact personally identifiable information (PII) by classifying candidate spans with gradient boosting.

`candidates` generates overlapping spans with high recall, `features` extracts their format and context features,
and `detection` selects among them using boosted trees and calibrated thresholds. `examples` generates labelled
texts for an unlabelled corpus.
"""
