"""paysentry: payment screening with Spark.

Two fraud rules (amount and velocity) run as a Structured Streaming detector
and as a batch detector over the keyed ledger; keyed stores keep the ledger
and alert tables from their topics; the evaluator scores stream against batch.
See ``paysentry.plans`` for the jobs and README.md for an overview.
"""
