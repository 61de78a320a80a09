"""Model training and scoring as Spark jobs.

Fitted models are stored as table rows keyed by market, region and horizon, so a single query plan
can fit, store and apply any number of them. Models pooled across all markets are fitted from
partial aggregates merged by Spark, without collecting the training rows on one node.
"""
