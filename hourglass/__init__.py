"""hourglass: a PySpark warehouse for crypto-market and on-chain data.

Landed exchange and pool responses, chain block probes and contract reads become
raw bar and snapshot tables, a star schema of dimensions and facts, cross-venue
volume-weighted prices, holder balances, farm readings and portfolio analytics.
Every job is a DataFrame plan; Spark partitions, shuffles and optimises the work.
"""

__version__ = "0.1.0"
