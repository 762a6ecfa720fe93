"""cardsentry: payment-card anomaly detection on Spark DataFrames and Structured Streaming.

The package decodes raw transaction messages, scores them per card with three
rules (amount over limit, bursts of events, implausible location jumps),
stores scored rows with replay-safe upserts, grades verdicts against labels,
plants labelled anomalies for back-testing and turns exporter metric samples
into throughput and latency panels.
"""

import sys

from pyspark import cloudpickle

from cardsentry.config import RuleConfig

# Functions that run in Python workers are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["RuleConfig"]
