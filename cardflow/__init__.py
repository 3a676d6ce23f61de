"""cardflow: payment-transaction analytics and rule-based fraud detection on Spark.

One set of DataFrame operators serves landed history and Structured
Streaming: decode and validate JSON transactions, filter, reshape, expand
and route them, keep running totals and counts, flag high-value payments
and bursts in event-time windows with an explicit late-data rule, and write
counts, alerts and audit entries from restartable, checkpointed jobs.
"""

__version__ = "0.1.0"
