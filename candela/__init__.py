"""candela: intraday market-bar analytics on Spark.

Clean symbol listings, land and de-duplicate one-minute OHLCV bars, filter them
by liquidity and trading hours, build per-symbol window features and next-bar
direction labels, train boosted-tree classifiers and evaluate them on time
holdouts and walk-forward folds -- all as DataFrame jobs.
"""

__version__ = "0.1.0"
