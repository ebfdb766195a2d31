"""stayline: a Spark-native warehouse for periodic operational exports.

Raw monthly exports (care records, property management, payroll, public
reviews, sales leads) are landed incrementally, cleaned and quarantined,
modelled as a star schema with a type-2 care-level history and a daily
census, and then queried through fixed views, access-scoped reports and a
data-quality suite.  Every step is a DataFrame transformation, so Catalyst
plans it and the cluster runs it.
"""

__all__ = ["config", "session"]
